"""Test that physical plans include the optimizations needed for large inputs."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from hopledger.plans import forwarding, jobs
from hopledger.sources.data_folder import load_tables


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.agg_forwards_by_chan_id,
        jobs.agg_forwards_by_pub_key,
        jobs.forwards_by_peer_latest,
        jobs.agg_forwards_by_tag,
    ],
)
def test_aggregations_scan_forwards_once_and_prune_columns(
    spark, sample_data, plan_of, job
):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*fee_msat.*)", plan_of(job(spark, sample_data))
    )
    assert "time_ns" not in read_schema and "ts:" not in read_schema


def test_time_range_is_pushed_down_to_parquet_scan(spark, sample_data, plan_of):
    tables = load_tables(spark, sample_data, *jobs.FORWARDING_TABLES)
    plan = plan_of(
        forwarding.aggregate_by_channel(
            *tables, start=datetime(2024, 2, 1), end=datetime(2024, 3, 1)
        )
    )
    assert (
        "GreaterThanOrEqual(ts,2024-02-01T00:00), LessThanOrEqual(ts,2024-03-01T00:00)"
        in plan
    )
    assert "payload" not in plan


def test_short_id_list_is_pushed_down_to_parquet_scan(spark, sample_data, plan_of):
    plan = plan_of(
        forwarding.aggregate_by_side(
            *load_tables(spark, sample_data, "forwards"), chan_ids=[7, 8]
        )
    )
    assert "Or(In(incoming_channel_id, [7,8]),In(outgoing_channel_id, [7,8]))" in plan


def test_weekly_report_pushes_down_time_filter(spark, sample_data, plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,",
        plan_of(jobs.forwarding_report(spark, sample_data)),
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.forward_fee_audit,
        jobs.fee_change_impact,
        jobs.htlc_feed_gaps,
        jobs.idle_channels,
        jobs.channel_profit,
    ],
)
def test_temporal_joins_avoid_nested_loops_and_cartesian_products(
    spark, sample_data, plan_of, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop", plan_of(job(spark, sample_data))
    )


def test_top_destinations_are_limited_before_the_shuffle(spark, sample_data, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        jobs.peer_top_destinations(spark, sample_data)
    )


def test_wallet_running_balance_avoids_single_partition_window(
    spark, sample_data, plan_of
):
    plan = plan_of(jobs.wallet_running_balance(spark, sample_data))
    assert re.search(
        r"Input \[\d+\]: \[tx_hash.*\nArguments: hashpartitioning\(_slice", plan
    )


def test_single_peer_filter_is_pushed_down_as_channel_ids(spark, sample_data, plan_of):
    pub_key = jobs.known_peers(spark, sample_data).where("channels = 2").first().pub_key
    plan = plan_of(jobs.agg_forwards_by_pub_key(spark, sample_data, ids=[pub_key]))
    assert re.search(r"PushedFilters: .*In\(incoming_channel_id", plan)
