"""Test that streaming jobs produce the same tables regardless of batching, arrival order or crashes."""

from __future__ import annotations

import random
import shutil
from collections import Counter
from datetime import datetime

import pytest
from hopledger.sources.data_folder import DataFolder
from hopledger.streaming import jobs
from hopledger.streaming.gossip import GossipHeavyHitters
from tests.compare import assert_same_rows, query
from tests.made_up import SECOND_NS, write_file, write_tables
from tests.work_done import count_rows_read_by_source

# Maps each job to its source feed and the number of table writes after which its second run is interrupted.
STREAMS = {
    "ingest_forwards": ("forward_feed", 1),
    "ingest_channel_events": ("channel_feed", 2),
    "ingest_htlc_events": ("htlc_feed", 1),
    "ingest_transactions": ("tx_feed", 3),
    "ingest_node_updates": ("graph_feed", 2),
    "ingest_policy_updates": ("graph_feed", 3),
    "live_open_channels": ("channel_feed", 1),
    "live_known_peers": ("channel_feed", 1),
    "stream_peer_totals": ("forward_feed", 2),
    "stream_hourly_forwards": ("forward_feed", 1),
    "stream_stuck_htlcs": ("htlc_feed", 1),
    "stream_failure_bursts": ("htlc_feed", 1),
    "stream_flapping_channels": ("channel_feed", 1),
    "stream_network_policies": ("graph_feed", 1),
}


@pytest.fixture
def land(tmp_path):
    """Return a function that adds a Parquet file to a feed in the test's data directory."""
    file_counts = Counter()

    def add_file(feed, rows):
        file_counts[feed] += 1
        write_file(
            tmp_path / f"{feed}.parquet" / f"{file_counts[feed]}.parquet", feed, rows
        )

    return add_file


@pytest.fixture
def drain(spark, tmp_path):
    """Return a function that runs a job on the test's data directory, resuming from its last run."""
    return lambda job: job(spark, str(tmp_path), str(tmp_path / "output"))


def make_htlc_event(seconds, kind, htlc_id=0, event_type=3):
    ids = {
        "incoming_channel_id": 1,
        "incoming_htlc_id": htlc_id,
        "outgoing_channel_id": 2,
        "outgoing_htlc_id": 0,
    }
    return {
        "timestamp_ns": int(seconds * SECOND_NS),
        "event_type": event_type,
        "kind": kind,
        **ids,
    }


def test_peer_totals_are_reattributed_after_late_channel_open(tmp_path, land, drain):
    def make_forward_event(seq, chan_id):
        amounts = {"amt_in_msat": 5_000, "amt_out_msat": 4_000, "fee_msat": 1_000}
        return {
            "seq": seq,
            "timestamp_ns": 1,
            "chan_id_in": chan_id,
            "chan_id_out": 2,
            **amounts,
        }

    write_tables(tmp_path, channel_event=[])
    land("forward_feed", [make_forward_event(seq=9, chan_id=1)])
    assert_same_rows(drain(jobs.stream_peer_totals), [("", 5, 1, 1, 4, 1, 1)])
    open_fields = {"ts": datetime(2024, 1, 1), "event_type": 0}
    events = [
        {"seq": n, "chan_id": n, "pub_key": key, **open_fields}
        for n, key in ((1, "ann"), (2, "bob"))
    ]
    write_tables(tmp_path, channel_event=events)
    land("forward_feed", [make_forward_event(seq=1, chan_id=3)])
    assert_same_rows(
        drain(jobs.stream_peer_totals),
        [("", 5, 1, 1, 0, 0, 0), ("bob", 0, 0, 0, 4, 1, 1)],
    )


def test_stuck_htlc_alert_fires_on_timeout_and_is_retracted_by_late_result(land, drain):
    land(
        "htlc_feed",
        [make_htlc_event(0, "offer"), make_htlc_event(600, "settle", event_type=2)],
    )
    assert drain(jobs.stream_stuck_htlcs).count() == 0
    land("htlc_feed", [make_htlc_event(601, "settle", event_type=2)])
    assert drain(jobs.stream_stuck_htlcs).count() == 1
    land("htlc_feed", [make_htlc_event(600, "settle")])
    assert drain(jobs.stream_stuck_htlcs).count() == 0


def test_late_failure_merges_two_bursts(land, drain):
    minutes = [*range(15), *range(16, 26), *range(100, 109)]
    land(
        "htlc_feed",
        [make_htlc_event(60 * minute, "link_fail", minute) for minute in minutes],
    )
    assert_same_rows(
        drain(jobs.stream_failure_bursts).select("failures"), [(15,), (10,)]
    )
    land("htlc_feed", [make_htlc_event(60 * 109, "forward_fail")])
    assert_same_rows(
        drain(jobs.stream_failure_bursts).select("failures"), [(15,), (10,), (10,)]
    )
    land("htlc_feed", [make_htlc_event(60 * 15, "forward_fail")])
    assert_same_rows(
        drain(jobs.stream_failure_bursts).select("failures"), [(26,), (10,)]
    )


def test_ongoing_burst_is_extended_without_rereading_earlier_failures(
    tmp_path, land, drain
):
    monday_seconds = 4 * 86_400
    land(
        "htlc_feed",
        [
            make_htlc_event(monday_seconds + 50 * step, "link_fail")
            for step in range(-20, 2)
        ],
    )
    drain(jobs.stream_failure_bursts)
    # Corrupt the previous week's failures file so that any attempt to read it fails.
    (previous_week_file,) = tmp_path.glob(
        "output/failures/*/period=1969-12-29/*.parquet"
    )
    previous_week_file.write_bytes(b"no longer Parquet")
    land(
        "htlc_feed",
        [make_htlc_event(monday_seconds + 50 * step, "link_fail") for step in (1, 2)],
    )
    assert_same_rows(
        drain(jobs.stream_failure_bursts).select("failures", "targets"), [(23, 1)]
    )


def assert_heavy_hitters(result_rows, exact_counts, one_in):
    total = sum(exact_counts.values())
    estimates = {row.pub_key: row.updates for row in result_rows}
    assert {row.total_updates for row in result_rows} == {total}
    assert {
        key for key, count in exact_counts.items() if count * one_in >= total
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] * 2 * one_in >= total
        assert 0 <= (exact_counts[key] - estimate) * 2 * one_in <= total


def test_heavy_hitters_meet_error_bounds_with_fewer_counters_than_nodes(
    spark, tmp_path, land
):
    senders = [f"quiet-{i}" for i in range(700)] + ["loud"] * 200 + ["borderline"] * 100
    random.Random(0).shuffle(senders)
    for start in range(0, len(senders), 250):
        updates = [
            {"advertising_node": sender}
            for sender in [*senders[start : start + 250], "", None]
        ]
        land(
            "graph_feed",
            [{"seq": start, "channel_updates": updates}, {"seq": start + 1}],
        )
    job = GossipHeavyHitters(str(tmp_path / "output"), spark, one_in=10)
    job.drain(DataFolder(spark, str(tmp_path), files_per_batch=1))
    assert_heavy_hitters(job.read().collect(), Counter(senders), one_in=10)
    assert job.summary.read().count() <= 41


def test_heavy_hitters_meet_error_bounds_on_sample_gossip(spark, large_data):
    sql = """SELECT u.advertising_node, count(*) FROM (SELECT unnest(channel_updates) AS u FROM graph_feed)
             WHERE u.advertising_node <> '' GROUP BY 1"""
    result_rows = jobs.approx_gossip_heavy_hitters(spark, large_data).collect()
    assert_heavy_hitters(result_rows, dict(query(large_data, sql)[1]), one_in=500)


def test_network_policies_do_not_rescan_batch_for_each_lookup(
    spark, awkward_data, tmp_path
):
    def run_job():
        jobs.stream_network_policies(spark, awkward_data)

    feed_rows, cached_rows = count_rows_read_by_source(
        spark, run_job, tmp_path, "/graph_feed.parquet", "InMemoryTableScan"
    )
    assert feed_rows == DataFolder(spark, awkward_data).read("graph_feed").count()
    assert 0 < cached_rows <= 4 * feed_rows


def test_network_policies_handle_null_ids_duplicates_and_empty_batches(
    tmp_path, land, drain
):
    # The edges and updates are synthetic, and some are intentionally incomplete.
    def make_update(chan_id, node):
        return {
            "chan_id": chan_id,
            "advertising_node": node,
            "routing_policy": {"last_update": 9},
        }

    def process_batch(*messages):
        land(
            "graph_feed",
            [
                {"seq": 1, "received_at": datetime(2024, 7, 1), **message}
                for message in messages
            ],
        )
        return drain(jobs.stream_network_policies).select(
            "chan_id", "announcing_pub_key", "last_update"
        )

    edges = [
        {"channel_id": n, "node1_pub": "a", "node1_policy": {"last_update": 5}}
        for n in (None, 1, 1, 2, 2, 3)
    ]
    write_tables(tmp_path, edge_snapshot=edges)
    unchanged_rows = [(None, "a", 5), (1, "a", 5), (1, "a", 5)]
    assert_same_rows(
        process_batch(), [*unchanged_rows, (2, "a", 5), (2, "a", 5), (3, "a", 5)]
    )
    updates = {
        "channel_updates": [
            make_update(2, "a"),
            make_update(None, None),
            {"chan_id": 1},
            None,
        ]
    }
    closes = {"closed_chans": [{"chan_id": 3}, {"chan_id": 3}]}
    assert_same_rows(
        process_batch(updates, updates, closes, {}),
        [*unchanged_rows, (2, "a", 9), (0, "", 9)],
    )
    late_message = {
        "channel_updates": [make_update(3, "a")],
        "closed_chans": [{"chan_id": None}],
    }
    assert_same_rows(process_batch(late_message), [*unchanged_rows, (2, "a", 9)])
