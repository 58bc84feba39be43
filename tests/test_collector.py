"""Integration tests for the collector: restarts, migrations, JSON feeds and quarantine."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from hopledger.collector import landed_gossip, migrations, validation
from hopledger.plans.channels import open_channels
from hopledger.sources.data_folder import DataFolder
from hopledger.sources.warehouse import Warehouse
from hopledger.streaming.totals import HourlyForwards
from tests.compare import assert_same_rows
from tests.made_up import write_tables


def test_malformed_gossip_lines_are_quarantined_with_raw_text(spark, tmp_path):
    message = {
        "seq": 1,
        "received_at": "2024-07-04T00:00:00.000001",
        "node_updates": [
            {"features": {"17": {"is_known": True}, "5": {}}},
            {"alias": "no features"},
        ],
        "channel_updates": [{"chan_id": 2**63 - 1}, {}],
    }
    # These lines are intentionally malformed.
    malformed_lines = [
        json.dumps(message)[:-1],
        json.dumps({**message, "seq": "one"}),
        json.dumps({**message, "node_updates": [{"features": {"five": {}}}]}),
        json.dumps({"seq": 2}),
        "[]",
    ]
    minimal_message = {"seq": 3, "received_at": "2024-07-04T00:00:01"}
    (tmp_path / "lines.json").write_text(
        "\n".join(
            [json.dumps(message), "", *malformed_lines, json.dumps(minimal_message)]
        )
    )
    quarantine = Warehouse(spark, str(tmp_path)).quarantine("graph_feed")

    assert_same_rows(
        landed_gossip.summarize_landed_gossip(
            spark.read.text(f"{tmp_path}/lines.json"), quarantine
        ),
        [
            (1, datetime(2024, 7, 4, 0, 0, 0, 1), 2, 2, 0, [5, 17], 2**63 - 1),
            (3, datetime(2024, 7, 4, 0, 0, 1), 0, 0, 0, [], None),
        ],
    )
    assert_same_rows(
        quarantine.read(), [("torn line", line) for line in malformed_lines]
    )


def test_readers_do_not_silently_drop_malformed_lines(spark, tmp_path, caplog):
    # The first two lines are intentionally malformed.
    malformed_lines = ['{"seq": "one", "timestamp_ns": 1500}', '{"seq": 2, "timest']
    (tmp_path / "forward_feed.json").write_text(
        "\n".join([*malformed_lines, '{"seq": 3, "timestamp_ns": 3500}'])
    )
    source = DataFolder(
        spark, write_tables(tmp_path, channel_feed=[], graph_feed=[], tx_feed=[])
    )
    output_dir = str(tmp_path / "output")

    assert source.read("forward_feed").count() == 1
    assert "2 torn lines of forward_feed" in caplog.text
    HourlyForwards(output_dir, spark).drain(source)
    assert_same_rows(
        Warehouse(spark, output_dir).quarantine("hourly_forwards").read(),
        [("torn line", line) for line in malformed_lines],
    )
    with pytest.raises(validation.SchemaMismatch, match="forward_feed: 2 lines"):
        validation.validate_feeds(source, output_dir)
    violations_df = validation.get_violations_table(
        spark, output_dir, "forward_feed"
    ).read()
    assert_same_rows(
        violations_df,
        [("forward_feed", "torn_line", line, 1) for line in malformed_lines],
    )


def test_json_node_features_may_be_a_list_or_keyed_by_bit(spark, tmp_path):
    variants = [
        {"17": {"is_known": True}},
        [{"feature_bit": 17, "is_known": True}],
        {},
        None,
    ]
    (tmp_path / "node_snapshot.json").write_text(
        "\n".join(json.dumps({"features": variant}) for variant in variants)
    )
    features_df = (
        DataFolder(spark, str(tmp_path)).read("node_snapshot").select("features")
    )
    expected_feature = (17, None, None, True)
    assert_same_rows(
        features_df, [([expected_feature],), ([expected_feature],), ([],), (None,)]
    )


def test_json_snapshot_round_trips_and_fails_fast_on_malformed_lines(
    spark, awkward_data, tmp_path
):
    snapshot_df = DataFolder(spark, awkward_data).read("channel_snapshot")
    snapshot_df.write.json(f"{tmp_path}/channel_snapshot.json")
    assert_same_rows(
        DataFolder(spark, str(tmp_path)).read("channel_snapshot"), snapshot_df
    )

    # This line is intentionally truncated.
    (tmp_path / "channel_snapshot.json" / "torn.json").write_text(
        '{"chan_id": 1, "capac'
    )
    with pytest.raises(Exception, match="torn.json"):
        DataFolder(spark, str(tmp_path)).read("channel_snapshot").collect()


def test_validation_rejects_feed_with_schema_mismatch(spark, tmp_path):
    spark.sql("SELECT 'one' AS seq").write.parquet(f"{tmp_path}/tx_feed.parquet")
    with pytest.raises(
        validation.SchemaMismatch,
        match="seq should be bigint but is string; is_live .* missing",
    ):
        validation.check_schema(DataFolder(spark, str(tmp_path)), "tx_feed")
