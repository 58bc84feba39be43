"""Tests for forwarding aggregations, using a synthetic dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from hopledger.plans import forwarding, jobs, sql_functions
from hopledger.plans.dashboard import (
    ForwardsRequest,
    GroupType,
    aggregate_forwards,
    build_forwarding_report,
)
from hopledger.plans.joined_totals import JoinedTotals
from hopledger.sources.data_folder import DataFolder, load_tables
from tests.compare import assert_same_rows
from tests.made_up import SECOND_NS, make_forward, to_epoch_nanos, write_tables

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)
LONG_ALIAS = "a name that goes on and on"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write test tables: channel 1 ('ann') was opened then closed, 2 ('bob', alias changed) is open, 3 is unknown."""
    events = [(0, 1, "ann"), (1, 1, "ann"), (0, 2, "bob")]
    aliases = [("ann", LONG_ALIAS), ("bob", "old"), ("bob", "new"), ("bob", "new")]
    return write_tables(
        tmp_path_factory.mktemp("forwarding"),
        forwards=[
            make_forward(to_epoch_nanos(MONDAY), 1, 2, amount_msat=1_600, fee_msat=600),
            make_forward(
                to_epoch_nanos(TUESDAY), 1, 2, amount_msat=1_600, fee_msat=600
            ),
            make_forward(
                to_epoch_nanos(TUESDAY) + 1_000, 2, 3, amount_msat=5_000, fee_msat=0
            ),
        ],
        channel_event=[
            {
                "seq": seq,
                "ts": MONDAY,
                "event_type": event_type,
                "chan_id": chan_id,
                "pub_key": pub_key,
            }
            for seq, (event_type, chan_id, pub_key) in enumerate(events)
        ],
        node_event=[
            {"seq": seq, "ts": MONDAY, "pub_key": pub_key, "alias": alias}
            for seq, (pub_key, alias) in enumerate(aliases)
        ],
        channel_snapshot=[
            {"chan_id": 1, "tags": ["both", "one"]},
            {"chan_id": 2, "tags": ["both", "both"]},
        ],
    )


@pytest.fixture
def tables(spark, data_dir):
    return load_tables(spark, data_dir, *jobs.FORWARDING_TABLES)


def test_channel_totals_count_each_forward_once_and_truncate_after_summing(tables):
    assert_same_rows(
        forwarding.aggregate_by_channel(*tables),
        [
            (1, "ann", LONG_ALIAS, 4, 1, 2, 0, 0, 0),
            (2, "bob", "new", 5, 0, 1, 3, 1, 2),
            (3, None, "", 0, 0, 0, 5, 0, 1),
        ],
    )


def test_joined_totals_fan_out_by_channel_event_and_alias(tables):
    totals_df = (
        JoinedTotals.per_alias(*tables)
        .by_channel()
        .select("chan_id", "alias", "count_in", "count_out")
    )
    assert_same_rows(
        totals_df,
        [
            (1, LONG_ALIAS, 4, 0),
            *[(2, "old", 1, 2), (2, "new", 1, 2)] * 2,
            (3, "", 0, 1),
        ],
    )


def test_v1_totals_are_multiplied_by_node_event_count(tables):
    totals_df = (
        JoinedTotals.per_announcement(*tables)
        .by_peer()
        .select("pub_key", "alias", "count_in", "count_out")
    )
    assert_same_rows(
        totals_df,
        [("ann", LONG_ALIAS, 4, 0), ("bob", "new", 3, 6), (None, "???", 0, 1)],
    )


def test_time_range_bounds_are_inclusive(tables):
    totals_df = forwarding.aggregate_by_peer(
        *tables, start=TUESDAY, end=TUESDAY
    ).select("pub_key", "count_in", "count_out")
    assert_same_rows(totals_df, [("ann", 1, 0), ("bob", 0, 1)])


@pytest.mark.parametrize(
    ("job", "wanted", "count_out"),
    [
        (jobs.agg_forwards_by_chan_id, 2, 1),
        (jobs.agg_forwards_by_pub_key, "bob", 1),
        (jobs.agg_forwards_by_chan_id_v1, 2, 3),
        (jobs.agg_forwards_by_pub_key_v1, "bob", 3),
        (jobs.forwards_by_channel_latest, 2, 1),
        (jobs.forwards_by_peer_latest, "bob", 1),
        (jobs.agg_forwards_by_tag, "both", 1),
    ],
)
def test_aggregation_jobs_filter_by_time_range_and_ids(
    spark, data_dir, job, wanted, count_out
):
    rows = job(spark, data_dir, start=TUESDAY, end=TUESDAY, ids=[wanted]).collect()
    assert {(row[0], row.count_out) for row in rows} == {(wanted, count_out)}


def test_id_filter_accepts_list_or_dataframe(spark, tables):
    totals = JoinedTotals.per_announcement(*tables)
    assert [
        row.chan_id for row in totals.by_channel(chan_ids=[3, 3, 99]).collect()
    ] == [3]
    assert_same_rows(
        totals.by_channel(chan_ids=spark.sql("VALUES 3, 3, 99")),
        totals.by_channel(chan_ids=[3]),
    )
    assert totals.by_channel(chan_ids=[]).isEmpty()


def test_tag_totals_filter_by_tag_and_time_range(spark, data_dir):
    totals_df = forwarding.aggregate_by_tag(
        *load_tables(spark, data_dir, "forwards", "channel_snapshot"),
        end=MONDAY,
        tags=["both"],
    )
    assert_same_rows(totals_df, [("both", [1, 2], 2, 0, 1, 1, 0, 1)])


def test_request_raises_on_missing_group_type_or_channel_snapshot(tables):
    with pytest.raises(ValueError, match="group type"):
        ForwardsRequest(ids=[1])
    with pytest.raises(ValueError, match="channel snapshot"):
        aggregate_forwards(ForwardsRequest(GroupType.TAG), *tables)


def test_request_defaults_to_all_groups_up_to_now(tables):
    def get_group_ids(request, **options):
        return {
            row.group_id
            for row in aggregate_forwards(request, *tables, **options).collect()
        }

    assert get_group_ids(ForwardsRequest(GroupType.PEER)) == {"ann", "bob", None}
    assert get_group_ids(ForwardsRequest(GroupType.PEER), now=TUESDAY) == {"ann", "bob"}
    assert get_group_ids(ForwardsRequest(GroupType.PEER, ids=["bob"])) == {"bob"}
    assert (
        get_group_ids(
            ForwardsRequest(
                GroupType.PEER, from_ts=to_epoch_nanos(TUESDAY) // SECOND_NS + 1
            )
        )
        == set()
    )


def test_report_truncates_names_and_computes_percentages(tables):
    report_row = (
        build_forwarding_report(*tables, now=datetime(2024, 1, 9))
        .where("group_id = 'ann'")
        .first()
    )
    assert report_row.display_name == "a name that goes on ..."
    assert (
        report_row.count_total,
        report_row.count_in_pct,
        report_row.count_out_pct,
    ) == (2, 100.0, 0.0)


def test_sql_functions_accept_arguments(spark, data_dir, tables):
    sql_functions.register(DataFolder(spark, data_dir))
    timestamp_literal = f"TIMESTAMP_NTZ '{TUESDAY}'"
    assert_same_rows(
        spark.sql(
            f"SELECT * FROM agg_forwards_by_pub_key({timestamp_literal}, {timestamp_literal}, array('bob'))"
        ),
        JoinedTotals.per_alias(*tables).by_peer(TUESDAY, TUESDAY, ["bob"]),
    )
    assert spark.sql(
        "SELECT array_subtract(array('b', 'a', 'b', 'c'), array('c'))"
    ).first()[0] == ["a", "b"]


def test_tag_channels_are_paginated_across_rows(spark, data_dir, tables):
    request = ForwardsRequest(GroupType.TAG, page_channels=1)
    pages_df = aggregate_forwards(
        request, *tables, *load_tables(spark, data_dir, "channel_snapshot")
    )
    expected = [("both", 0, [1], 3), ("both", 1, [2], 3), ("one", 0, [1], 2)]
    assert_same_rows(
        pages_df.select("group_id", "page", "channels.chan_id", "count_in"), expected
    )
