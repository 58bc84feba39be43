"""Synthetic test data. Contains no real keys, addresses or transactions.

``generate_edge_case_tables`` samples each value from a small set, so timestamp ties, duplicate keys,
nulls and boundary values are common. The first choice in a list is usually the hot key.
"""

from __future__ import annotations

import base64
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopledger.schemas import SCHEMAS

Record = dict[str, object]

EPOCH = datetime(1970, 1, 1)
SECOND_NS = 10**9

TXIDS = [bytes(range(start, start + 32)) for start in range(100, 220, 15)]
CHANNEL_POINTS = [f"{txid[::-1].hex()}:{index % 2}" for index, txid in enumerate(TXIDS)]
CHANNELS = [(700_000 << 40) + (index << 16) + 1 for index in range(len(TXIDS))]
OWN_NODES = ["own-1", "own-2"]
PEERS = ["peer-a", "peer-A", "peer-￮", "peer-\U0001f600", "peer-e", "peer-f"]
NON_PEERS = [f"far-{index:02}" for index in range(14)]

# Includes timestamps 7 and 30 days apart, and one in New York's daylight saving time gap.
TIMESTAMPS = [
    datetime(2024, 1, 31, 23, 59, 59, 999_999),
    datetime(2024, 2, 1),
    datetime(2024, 3, 3, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 0),
    datetime(2024, 3, 17, 2, 30),
    datetime(2024, 5, 1),
    datetime(2024, 6, 1),
    datetime(2024, 6, 26),
    datetime(2024, 7, 19),
    datetime(2024, 7, 26),
]
TAKEN_AT = TIMESTAMPS[6]


def to_epoch_nanos(timestamp: datetime) -> int:
    """Convert a naive UTC datetime to nanoseconds since the Unix epoch."""
    return (timestamp - EPOCH) // timedelta(microseconds=1) * 1000


def make_forward(
    time_ns: int,
    incoming_channel_id: int,
    outgoing_channel_id: int,
    amount_msat: int,
    fee_msat: int,
) -> Record:
    """Build a row for the forwards table."""
    return {
        "time_ns": time_ns,
        "ts": EPOCH + timedelta(microseconds=(time_ns + 500) // 1000),
        "incoming_channel_id": incoming_channel_id,
        "outgoing_channel_id": outgoing_channel_id,
        "incoming_amount_msat": amount_msat + fee_msat,
        "outgoing_amount_msat": amount_msat,
        "fee_msat": fee_msat,
    }


def write_file(path: Path, table_name: str, rows: list[Record]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[Record]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for table_name, rows in tables.items():
        write_file(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


class _RandomValueGenerator(random.Random):
    """Generates random column values for the test tables."""

    def of(self, *choices: object) -> object:
        return self.choice(choices)

    def hot(self, choices: list) -> object:
        return choices[0] if self.random() < 1 / 3 else self.choice(choices)

    def with_nulls(self, **fields: object) -> Record:
        return {
            name: None if self.random() < 0.08 else value
            for name, value in fields.items()
        }

    def struct(self, **fields: object) -> Record | None:
        return None if self.random() < 0.08 else self.with_nulls(**fields)

    def moment(self) -> datetime:
        return self.choice(TIMESTAMPS) - timedelta(
            microseconds=self.of(0, 0, 0, 1, 900_000_000, 3_600_000_000)
        )

    def time_ns(self) -> int:
        return to_epoch_nanos(self.moment()) - self.of(
            0, 0, 499, 500, 501, SECOND_NS, SECOND_NS + 1, 2 * SECOND_NS
        )

    def amount(self) -> int:
        return self.of(0, 1, 999, 1_500, 100_000_000, 17_000_000_001)

    def point(
        self, index: int, txid_field: str = "funding_txid_bytes"
    ) -> Record | None:
        encoded = base64.b64encode(TXIDS[index]).decode()
        malformed = self.of(
            "",
            encoded[:-1],
            f"{encoded}\n",
            f"?{encoded[1:]}",
            base64.b64encode(TXIDS[index][1:]).decode(),
        )
        return self.struct(
            **{
                txid_field: malformed if self.random() < 0.1 else encoded,
                "output_index": index % 2,
            }
        )

    def announcement(self) -> Record:
        ipv4 = {"network": "tcp", "addr": "192.0.2.1:9735"}
        onion = {"network": None, "addr": "x.invalid:1"}
        low_bit = {
            "feature_bit": self.of(0, None),
            "feature_name": self.of("", None),
            "is_required": self.of(False, None),
        }
        high_bit = {
            "feature_bit": 9,
            "feature_name": "nine",
            "is_required": False,
            "is_known": True,
        }
        return {
            "alias": self.hot(["Same", "Same", "", " same", "é\U0001f600" * 7]),
            "color": "#000000",
            "node_addresses": self.hot(
                [None, [], [ipv4, onion], [onion, ipv4], [ipv4, ipv4, {"addr": None}]]
            ),
            "features": self.hot(
                [
                    [low_bit, high_bit],
                    [high_bit, low_bit],
                    [high_bit, low_bit, high_bit],
                    None,
                    [],
                ]
            ),
        }

    def policy(self) -> Record | None:
        return self.struct(
            time_lock_delta=40,
            min_htlc=self.hot([0, 0, 100_000_000, 100_000_001]),
            fee_base_msat=self.of(0, 1_000),
            fee_rate_milli_msat=self.hot([0, 0, 10, 2**32 - 1]),
            disabled=self.random() < 0.3,
            max_htlc_msat=self.hot([0, 0, 99_999_999, 100_000_000]),
            last_update=self.of(0, 5, 7),
        )

    def channel(self, index: int) -> Record:
        return {
            "chan_id": self.of(*[CHANNELS[index]] * 6, 0, CHANNELS[0]),
            "channel_point": self.of(
                *[CHANNEL_POINTS[index]] * 9, "", CHANNEL_POINTS[index].upper()
            ),
            "remote_pubkey": self.of(
                *[PEERS[index % len(PEERS)]] * 6,
                "",
                OWN_NODES[1],
                self.choice(NON_PEERS),
            ),
            "capacity": self.of(0, 1_000, 5_000_000),
        }

    def numbered(self, rows: list[Record]) -> list[Record]:
        return [
            {**row, "seq": seq}
            for row, seq in zip(rows, self.sample(range(3 * len(rows)), len(rows)))
        ]

    def with_copies(self, rows: list[Record]) -> list[Record]:
        return rows + self.choices(rows, k=len(rows) // 5)


def _generate_forwards(rng: _RandomValueGenerator) -> list[Record]:
    times_ns = {to_epoch_nanos(TIMESTAMPS[-1]), *(rng.time_ns() for _ in range(220))}
    rows = []
    for time_ns in sorted(times_ns):
        channels = [
            *CHANNELS[: 3 if time_ns >= to_epoch_nanos(TIMESTAMPS[-4]) else 7],
            0,
            42,
        ]
        rows.append(
            make_forward(
                time_ns,
                rng.choice(channels),
                rng.hot(channels),
                rng.amount(),
                rng.of(0, 1, 1_000),
            )
        )
    return rows


def _generate_channel_events(rng: _RandomValueGenerator) -> list[Record]:
    payloads = (
        '{"capacity": 7, "local_balance": null, "initiator": true, "close_type": 2, "other": [1]}',
        '{ "type": 0, "Channel": {"OpenChannel": {"remote_balance": 3, "capacity": 9007199254740993}}}',
        '{"Channel": {"ClosedChannel": {"closing_tx_hash": "c\\"1", "settled_balance": 4}}}',
        '{"Channel": {"OpenChannel": {}, "ClosedChannel": "{}"}}',
        '{"Channel": null}',
        "[]",
        "null",
    )
    rows = []
    for _ in range(160):
        index = rng.hot(list(range(7)))
        event_type = rng.of(0, 0, 0, 1, 2, 2, 3, 3, 3, 4, 5, 6)
        channel = rng.channel(index)
        has_channel_details = event_type in (0, 1) or rng.random() < 0.05
        rows.append(
            {
                "ts": min(rng.moment(), TIMESTAMPS[-1 - index]),
                "event_type": event_type,
                "chan_id": channel["chan_id"] if has_channel_details else 0,
                "chan_point": channel["channel_point"],
                "pub_key": channel["remote_pubkey"] if has_channel_details else "",
                "payload": rng.choice(payloads),
                "imported": rng.random() < 0.3,
            }
        )
    return rng.numbered(rows)


def _generate_routing_policies(rng: _RandomValueGenerator) -> list[Record]:
    rows = [
        {
            "ts": rng.moment(),
            "chan_id": rng.hot(CHANNELS[:6]),
            "announcing_pub_key": rng.hot([*OWN_NODES, PEERS[0]]),
            "chan_point": rng.choice(CHANNEL_POINTS),
            "outbound": rng.random() < 0.7,
            "disabled": rng.random() < 0.2,
            "time_lock_delta": 40,
            "min_htlc": 0,
            "max_htlc_msat": 0,
            "fee_base_msat": rng.of(0, 1_000),
            "fee_rate_mill_msat": rng.hot([0, 10, 2**32 - 1]),
        }
        for _ in range(150)
    ]
    return rng.numbered(rows)


def _generate_channel_snapshot(rng: _RandomValueGenerator) -> list[Record]:
    rows_by_key = {}
    for index in [*range(len(CHANNEL_POINTS))] * 3:
        row = {
            **rng.channel(index),
            "is_closed": rng.random() < 0.2,
            "taken_at": TAKEN_AT,
            "local_balance": rng.of(None, 0, 300, 700, 4_900_000),
            "remote_balance": rng.of(None, 0, 100),
            "closing_tx_hash": rng.of(None, "closing", CHANNEL_POINTS[1][:64]),
            "tags": rng.of(None, [], ["a", "a", None], ["A", "", " a"], ["a", "b"]),
        }
        if rng.random() < 0.25:
            row["channel_point"] = f"{CHANNEL_POINTS[0][:64]}:{index + 2}"
        rows_by_key[row["channel_point"], row["is_closed"]] = row
    return rng.with_copies(list(rows_by_key.values()))


def _generate_node_snapshot(rng: _RandomValueGenerator) -> list[Record]:
    rows = []
    for pub_key in ["", *OWN_NODES, *PEERS[:-1], *NON_PEERS[::2], "lonely"]:
        announcement = rng.with_nulls(**rng.announcement())
        rows.append(
            {
                **announcement,
                "addresses": announcement["node_addresses"],
                "pub_key": pub_key,
                "is_own": pub_key in OWN_NODES,
            }
        )
    return [{**row, "taken_at": rng.of(TAKEN_AT, TIMESTAMPS[3])} for row in rows]


def _generate_edge_snapshot(rng: _RandomValueGenerator) -> list[Record]:
    rows = []
    for index in range(55):
        is_own_channel = index < len(CHANNELS)
        candidate_nodes = (PEERS + NON_PEERS)[rng.of(0, 0, 4, 8, 12, 16) :][:6]
        endpoints = (
            (rng.hot(OWN_NODES), PEERS[index % len(PEERS)])
            if is_own_channel
            else rng.sample(candidate_nodes, 2)
        )
        txid = CHANNEL_POINTS[index % len(CHANNEL_POINTS)][:64]
        edge_case_points = (
            f"{txid.upper()}:007",
            f"{txid}:4294967295",
            f"{txid}:4294967296",
            f"{txid}:1\n",
            f"{txid}:+1",
        )
        rows.append(
            {
                "channel_id": CHANNELS[index] if is_own_channel else 2**63 - index,
                "taken_at": TAKEN_AT,
                "chan_point": rng.of(
                    *[f"{txid}:0"] * 6, *edge_case_points, txid, f"{txid}:{'0' * 30}1"
                ),
                "node1_pub": endpoints[0],
                "node2_pub": endpoints[1],
                "capacity": rng.hot([5_000_000, 5_000_000, 0, 99_999, 100_000]),
                "node1_policy": rng.policy(),
                "node2_policy": rng.policy(),
            }
        )
    return rows


def _generate_forward_feed(rng: _RandomValueGenerator) -> list[Record]:
    rows = [
        {
            "timestamp_ns": rng.time_ns()
            + rng.of(0, 0, 0, 500, 200 * 86_400 * SECOND_NS),
            "chan_id_in": rng.hot([*CHANNELS[:3], 0]),
            "chan_id_out": rng.hot([*CHANNELS[:3], 42]),
            "amt_in_msat": rng.amount(),
            "amt_out_msat": rng.amount(),
            "fee_msat": rng.of(None, 0, 1, 501),
        }
        for _ in range(250)
    ]
    return rng.with_copies(rng.numbered(rows))


def _generate_htlc_feed(rng: _RandomValueGenerator) -> list[Record]:
    rows = []
    for attempt in range(260):
        start_ns = (
            to_epoch_nanos(rng.hot(TIMESTAMPS[::-2]))
            + rng.randrange(14) * 60 * SECOND_NS
        )
        common_fields = {
            "event_type": rng.of(3, 3, 3, 3, 3, 3, 0, 1, 2),
            "incoming_channel_id": rng.hot(CHANNELS[:2]),
            "incoming_htlc_id": attempt // 2,
            "outgoing_channel_id": rng.hot([*CHANNELS[:3], 0]),
            "outgoing_htlc_id": 0,
        }
        kinds = ["offer"] * 4 + ["settle", "forward_fail", "link_fail"] * 2 + ["odd"]
        for kind in rng.sample(kinds, rng.of(1, 2, 4)):
            delay_ns = (
                0
                if kind == "offer"
                else rng.of(
                    0, 0, 1, -60 * SECOND_NS, 600 * SECOND_NS, 600 * SECOND_NS + 1
                )
            )
            details = rng.with_nulls(
                incoming_amt_msat=rng.amount(),
                outgoing_amt_msat=rng.of(0, 1_500),
                failure_detail=rng.of("", "UNKNOWN", "NO_BALANCE"),
                preimage=rng.of("", "p1", "P1", "p2"),
            )
            rows.append(
                {
                    **common_fields,
                    **details,
                    "kind": kind,
                    "timestamp_ns": start_ns + delay_ns,
                }
            )
    return rng.with_copies(rows)


def _generate_channel_feed(rng: _RandomValueGenerator) -> list[Record]:
    rows = []
    for _ in range(220):
        index = rng.hot(list(range(len(CHANNEL_POINTS))))
        rows.append(
            {
                "received_at": rng.moment(),
                "event_type": rng.of(0, 0, 1, 2, 3, 3, 3, 3, 3, 3, 4, 5, 6, -1),
                "open_channel": rng.struct(**rng.channel(index)),
                "closed_channel": rng.struct(
                    **rng.channel(index), closing_tx_hash="closing"
                ),
                "active_channel": rng.point(index),
                "inactive_channel": rng.point(index),
                "pending_open_channel": rng.point(index, "txid"),
                "fully_resolved_channel": rng.point(index),
            }
        )
    return rng.numbered(rows)


def _generate_graph_feed(rng: _RandomValueGenerator) -> list[Record]:
    def make_node_update() -> Record:
        return rng.with_nulls(
            identity_key=rng.hot([*PEERS, *OWN_NODES, *NON_PEERS, ""]),
            **rng.announcement(),
        )

    def make_channel_update() -> Record:
        index = rng.hot(list(range(len(CHANNEL_POINTS))))
        return rng.with_nulls(
            chan_id=CHANNELS[index],
            chan_point=rng.point(index),
            capacity=rng.of(1, 2),
            routing_policy=rng.policy(),
            advertising_node=rng.hot([*OWN_NODES, PEERS[0], ""]),
            connecting_node=rng.choice(PEERS),
        )

    rows = [
        {
            "received_at": rng.moment(),
            "node_updates": rng.of(
                None, [], *[[make_node_update() for _ in range(rng.of(1, 6))]] * 3
            ),
            "channel_updates": rng.of(
                None, [], *[[make_channel_update() for _ in range(rng.of(1, 12))]] * 3
            ),
            "closed_chans": rng.of(
                *[None, []] * 12, [{"chan_id": rng.of(None, CHANNELS[2], 2**63 - 20)}]
            ),
        }
        for _ in range(120)
    ]
    return rng.numbered(rows)


def _generate_tx_feed(rng: _RandomValueGenerator) -> list[Record]:
    tx_hashes = [
        *(point[:64] for point in CHANNEL_POINTS[:5]),
        "closing",
        "CLOSING",
        *(f"other-{n}" for n in range(40)),
    ]
    rows = [
        {
            "is_live": rng.random() < 0.5,
            "tx_hash": rng.hot(tx_hashes),
            "time_stamp": to_epoch_nanos(rng.choice(TIMESTAMPS[2:6])) // SECOND_NS,
            "amount": rng.of(-5_000, 0, 700),
            **rng.with_nulls(
                total_fees=rng.of(0, 101),
                num_confirmations=rng.randrange(9),
                block_hash="block",
                dest_addresses=rng.of([], ["x", "x", ""], ["X", "y"], ["y", "x"]),
                tx_label="label",
            ),
        }
        for _ in range(120)
    ]
    return rng.with_copies(rng.numbered(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Record]]:
    """Generate edge-case rows for all twelve input tables, keyed by table name."""
    rng = _RandomValueGenerator(seed)
    announcements = [
        {
            "ts": rng.moment(),
            "pub_key": rng.hot([*PEERS[:4], OWN_NODES[0], ""]),
            **rng.announcement(),
        }
        for _ in range(70)
    ]
    return {
        "forwards": _generate_forwards(rng),
        "channel_event": _generate_channel_events(rng),
        "node_event": rng.numbered(announcements),
        "routing_policy": _generate_routing_policies(rng),
        "channel_snapshot": _generate_channel_snapshot(rng),
        "node_snapshot": _generate_node_snapshot(rng),
        "edge_snapshot": _generate_edge_snapshot(rng),
        "forward_feed": _generate_forward_feed(rng),
        "htlc_feed": _generate_htlc_feed(rng),
        "channel_feed": _generate_channel_feed(rng),
        "graph_feed": _generate_graph_feed(rng),
        "tx_feed": _generate_tx_feed(rng),
    }
