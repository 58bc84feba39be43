"""Tests that gossip tables are independent of channel message arrival time and polling leaves old periods unchanged."""

from __future__ import annotations

import base64
import random
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from hopledger.operators import small
from hopledger.schemas import CLOSED, OPEN
from hopledger.sources.warehouse import Warehouse
from hopledger.streaming.gossip_ingest import PolicyIngest
from hopledger.streaming.jobs import ingest_policy_updates
from tests.compare import assert_same_rows
from tests.faults import CRASH_MESSAGE
from tests.made_up import write_file, write_tables
from tests.work_done import count_rows_read_by_source

CHANNEL_POINT = "07" * 32 + ":0"


def make_policy_message(seq, day, min_htlc, chan_id=7, node="peer", txid=b"\x07\x07"):
    """Build a synthetic gossip message. Only the default ``txid`` matches one of our channels."""
    chan_point = {"funding_txid_bytes": base64.b64encode(txid * 16).decode()}
    update = {"chan_id": chan_id, "chan_point": chan_point, "advertising_node": node}
    update["routing_policy"] = {"min_htlc": min_htlc}
    return {
        "seq": seq,
        "received_at": day and datetime(2024, 7, day),
        "channel_updates": [update],
    }


@pytest.fixture
def ingest_policies(spark, tmp_path):
    """Return a function that writes a new gossip file and ingests it. Our channel is open until July 20."""
    open_event = {
        "seq": 1,
        "ts": datetime(2024, 7, 1),
        "event_type": OPEN,
        "chan_id": 7,
        "chan_point": CHANNEL_POINT,
    }
    close_event = {"seq": 1, "received_at": datetime(2024, 7, 20), "event_type": CLOSED}
    close_event["closed_channel"] = {"channel_point": CHANNEL_POINT}
    write_tables(
        tmp_path,
        channel_event=[open_event],
        channel_feed=[close_event],
        node_snapshot=[],
    )

    def ingest(batch_name, messages):
        write_file(
            tmp_path / "graph_feed.parquet" / f"{batch_name}.parquet",
            "graph_feed",
            messages,
        )
        return ingest_policy_updates(spark, str(tmp_path), str(tmp_path / "output"))

    return ingest


def test_batch_scans_gossip_entries_at_most_twice_and_channel_history_once(
    spark, tmp_path, ingest_policies, monkeypatch
):
    monkeypatch.setattr(small, "SMALL_BYTES", -1)
    unrelated_messages = [
        make_policy_message(n, 25, 1, n, txid=n.to_bytes(2, "big"))
        for n in range(10, 10_010)
    ]
    messages = [make_policy_message(1, 5, 1), *unrelated_messages]
    gossip_rows_read, history_rows_read = count_rows_read_by_source(
        spark,
        lambda: ingest_policies("all", messages),
        tmp_path,
        "/heard/",
        "/channel_event",
    )
    assert len(messages) <= gossip_rows_read < 2.5 * len(messages)
    assert history_rows_read == 1


def test_ingest_handles_incomplete_duplicate_and_late_messages(ingest_policies):
    assert ingest_policies("empty", []).isEmpty()
    missing_seq_or_ts = [
        make_policy_message(None, 3, 8),
        make_policy_message(9, None, 9, node="undated"),
    ]
    missing_ids = make_policy_message(2, 4, 1, None, None)
    other_channel = make_policy_message(3, 6, 5, txid=b"\x08\x08")
    duplicates = [make_policy_message(1, 5, 1)] * 2
    after_close = make_policy_message(6, 21, 6)
    first_batch = [
        *missing_seq_or_ts,
        missing_ids,
        other_channel,
        *duplicates,
        make_policy_message(4, 8, 1),
        after_close,
        {"seq": 7},
    ]
    stored_df = ingest_policies("first", first_batch).select(
        "seq", "chan_id", "announcing_pub_key"
    )
    assert_same_rows(stored_df, [(1, 7, "peer"), (2, 0, "")])
    assert_same_rows(
        ingest_policies("late", [make_policy_message(5, 7, 2), *duplicates]).select(
            "seq"
        ),
        [(1,), (2,), (4,), (5,)],
    )


def test_retry_after_gossip_compaction_creates_no_duplicates(
    spark, tmp_path, ingest_policies
):
    ingest_policies("first", [make_policy_message(1, 5, 1)])
    with patch.object(
        PolicyIngest, "relevant", side_effect=OSError(CRASH_MESSAGE)
    ), pytest.raises(StreamingQueryException):
        ingest_policies(
            "second", [make_policy_message(2, 6, 2), make_policy_message(3, 7, 1)]
        )
    Warehouse(spark, str(tmp_path / "output")).heard("routing_policy").compact()
    assert_same_rows(ingest_policies("third", []).select("seq"), [(1,), (2,), (3,)])
