"""Parse the node's messages and snapshots into rows for the warehouse tables.

These are projections, so they work on both batch and streaming DataFrames. Rows keep their feed sequence
number as ``feed_seq`` and, where a message contains a list, their index in it as ``feed_pos``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.announcements import (
    ANNOUNCEMENT_COLUMNS,
    with_canonical_announcement,
)
from hopledger.functions.channel_keys import is_txid, channel_point_from_txid
from hopledger.functions.columns import as_json, fill_null, with_defaults
from hopledger.functions.times import from_nanos, from_seconds
from hopledger.schemas import (
    ACTIVE,
    CLOSED,
    FULLY_RESOLVED,
    INACTIVE,
    OPEN,
    PENDING_OPEN,
)

# Sort order of gossip entries: by arrival time, then by message, then by position within the message.
FEED_ORDER = ("ts", "feed_seq", "feed_pos")

NO_POLICY = "no policy"
MALFORMED_TXID = "malformed txid"

# The oneof fields of a lifecycle message, in event type order, mapped to their names in the stored payload.
CHANNEL_ONEOF_FIELDS = {
    "open_channel": "OpenChannel",
    "closed_channel": "ClosedChannel",
    "active_channel": "ActiveChannel",
    "inactive_channel": "InactiveChannel",
    "pending_open_channel": "PendingOpenChannel",
    "fully_resolved_channel": "FullyResolvedChannel",
}


def forwards(forward_feed: DataFrame) -> DataFrame:
    """Map forwarding history to the forwards table schema, without deduplicating."""
    return forward_feed.select(
        F.col("timestamp_ns").alias("time_ns"),
        from_nanos("timestamp_ns").alias("ts"),
        F.col("chan_id_in").alias("incoming_channel_id"),
        F.col("chan_id_out").alias("outgoing_channel_id"),
        F.col("amt_in_msat").alias("incoming_amount_msat"),
        F.col("amt_out_msat").alias("outgoing_amount_msat"),
        fill_null("fee_msat", 0).alias("fee_msat"),
        F.col("seq").alias("feed_seq"),
    )


def parse_htlc_events(htlc_feed: DataFrame) -> DataFrame:
    """Extract the timestamp, type and channels of each HTLC event, keeping the full message as JSON."""
    return htlc_feed.select(
        from_nanos("timestamp_ns").alias("ts"),
        "event_type",
        "outgoing_channel_id",
        "incoming_channel_id",
        as_json(F.struct(*htlc_feed.columns)).alias("payload"),
    )


def parse_transactions(tx_feed: DataFrame) -> DataFrame:
    """Map wallet transactions to the transaction table schema, without deduplicating."""
    detail_columns = (
        "amount",
        "num_confirmations",
        "block_hash",
        "block_height",
        "total_fees",
        "dest_addresses",
        "raw_tx_hex",
        "tx_label",
    )
    return with_defaults(tx_feed, *detail_columns).select(
        from_seconds("time_stamp").alias("ts"),
        "tx_hash",
        *detail_columns,
        "is_live",
        F.col("seq").alias("feed_seq"),
    )


def parse_channel_events(channel_feed: DataFrame) -> DataFrame:
    """Parse each lifecycle message into an event. ``chan_point`` is null if the txid is malformed.

    Open and close events identify their channel and peer. The other known types carry only a transaction id,
    and events of an unknown type are kept without a channel reference.
    """
    event_type = F.col("event_type")

    def get_channel_field(field: str, default: int | str) -> Column:
        when_open = F.when(event_type == OPEN, F.col(f"open_channel.{field}"))
        return fill_null(
            when_open.when(event_type == CLOSED, F.col(f"closed_channel.{field}")),
            default,
        )

    def build_channel_point(
        field: str, txid_field: str = "funding_txid_bytes"
    ) -> Column:
        return channel_point_from_txid(f"{field}.{txid_field}", f"{field}.output_index")

    chan_point = (
        F.when(event_type == ACTIVE, build_channel_point("active_channel"))
        .when(event_type == INACTIVE, build_channel_point("inactive_channel"))
        .when(
            event_type == PENDING_OPEN,
            build_channel_point("pending_open_channel", "txid"),
        )
        .when(
            event_type == FULLY_RESOLVED, build_channel_point("fully_resolved_channel")
        )
        .otherwise(get_channel_field("channel_point", ""))
    )
    channel_struct = F.struct(
        *(F.col(field).alias(name) for field, name in CHANNEL_ONEOF_FIELDS.items())
    )
    envelope = F.struct(
        channel_struct.alias("Channel"), event_type.alias("type"), "seq", "received_at"
    )
    return channel_feed.select(
        F.col("received_at").alias("ts"),
        "event_type",
        get_channel_field("chan_id", 0).alias("chan_id"),
        chan_point.alias("chan_point"),
        get_channel_field("remote_pubkey", "").alias("pub_key"),
        as_json(envelope).alias("payload"),
        F.lit(False).alias("imported"),
        F.col("seq").alias("feed_seq"),
    )


def snapshot_to_channel_events(channel_snapshot: DataFrame) -> DataFrame:
    """Convert each channel to an imported open or close event whose payload has no envelope."""
    channel = F.struct(
        *(
            name
            for name in channel_snapshot.columns
            if name not in ("is_closed", "taken_at")
        )
    )
    return channel_snapshot.select(
        F.col("taken_at").alias("ts"),
        F.when(F.col("is_closed"), CLOSED)
        .otherwise(OPEN)
        .cast("smallint")
        .alias("event_type"),
        "chan_id",
        F.col("channel_point").alias("chan_point"),
        F.col("remote_pubkey").alias("pub_key"),
        as_json(channel).alias("payload"),
        F.lit(True).alias("imported"),
    )


def snapshot_to_announcements(node_snapshot: DataFrame) -> DataFrame:
    """Return each node's announcement in canonical form, timestamped with the snapshot time."""
    nodes = node_snapshot.withColumnsRenamed(
        {"taken_at": "ts", "addresses": "node_addresses"}
    )
    return with_canonical_announcement(
        nodes.select("ts", "pub_key", *ANNOUNCEMENT_COLUMNS)
    )


def _explode_gossip_entries(graph_feed: DataFrame, array_column: str) -> DataFrame:
    return graph_feed.select(
        F.col("received_at").alias("ts"),
        F.col("seq").alias("feed_seq"),
        F.posexplode(array_column).alias("feed_pos", "entry"),
    )


def node_updates(graph_feed: DataFrame) -> DataFrame:
    """Return one row per node announcement in the gossip feed, in canonical form."""
    announcements = _explode_gossip_entries(graph_feed, "node_updates").select(
        *FEED_ORDER,
        fill_null("entry.identity_key", "").alias("pub_key"),
        *(f"entry.{name}" for name in ANNOUNCEMENT_COLUMNS),
    )
    return with_canonical_announcement(announcements)


def _policy_columns(policy: str) -> list[Column]:
    numeric_fields = ("time_lock_delta", "min_htlc", "max_htlc_msat", "fee_base_msat")
    return [
        fill_null(f"{policy}.last_update", 0).alias("last_update"),
        fill_null(f"{policy}.disabled", False).alias("disabled"),
        *(fill_null(f"{policy}.{name}", 0).alias(name) for name in numeric_fields),
        fill_null(f"{policy}.fee_rate_milli_msat", 0).alias("fee_rate_mill_msat"),
    ]


def parse_policy_updates(graph_feed: DataFrame) -> DataFrame:
    """Return one row per channel update in the gossip feed, with the raw update in ``entry``.

    ``chan_point`` is null if the txid is malformed. ``defect`` holds the first validation error
    (``NO_POLICY``, then ``MALFORMED_TXID``), or null if the update is valid.
    """
    txid_column = "entry.chan_point.funding_txid_bytes"
    return _explode_gossip_entries(graph_feed, "channel_updates").select(
        "*",
        fill_null("entry.chan_id", 0).alias("chan_id"),
        channel_point_from_txid(txid_column, "entry.chan_point.output_index").alias(
            "chan_point"
        ),
        fill_null("entry.advertising_node", "").alias("announcing_pub_key"),
        fill_null("entry.connecting_node", "").alias("to_pub_key"),
        fill_null("entry.capacity", 0).alias("capacity"),
        F.when(F.isnull("entry.routing_policy"), NO_POLICY)
        .when(~is_txid(txid_column), MALFORMED_TXID)
        .alias("defect"),
        *_policy_columns("entry.routing_policy"),
    )


def explode_directed_policies(edge_snapshot: DataFrame) -> DataFrame:
    """Explode each edge into one row per announced policy, directed from the announcing node to ``to_pub_key``."""

    def build_direction(src: str, dst: str) -> Column:
        return F.struct(
            F.col(f"{src}_pub").alias("announcing_pub_key"),
            F.col(f"{dst}_pub").alias("to_pub_key"),
            F.col(f"{src}_policy").alias("policy"),
        )

    directions = F.inline(
        F.array(build_direction("node1", "node2"), build_direction("node2", "node1"))
    )
    policies = edge_snapshot.select("*", directions).where(F.col("policy").isNotNull())
    return policies.select(
        F.col("taken_at").alias("ts"),
        F.col("channel_id").alias("chan_id"),
        "chan_point",
        "announcing_pub_key",
        "to_pub_key",
        "capacity",
        *_policy_columns("policy"),
    )
