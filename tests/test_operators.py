"""Test that skew-safe operators match their built-in Spark equivalents and split hot keys."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hopledger.functions.times import from_micros
from hopledger.operators.asof import as_of_join
from hopledger.operators.changes import detect_changes
from hopledger.operators.intervals import with_island
from hopledger.operators.joins import force_skew_join, allow_skew_join
from hopledger.operators.ordered import SLICE_COLUMN, OrderedRows
from hopledger.operators.percentiles import exact_percentiles
from hopledger.operators.selection import MAX_PUSHED_KEYS, collect_pushdown_keys
from hopledger.operators.time_spans import MAX_SPANS, in_spans, compute_time_spans
from tests.compare import assert_same_rows

ROW_COUNT = 6_000
ORDER = ("ts", "seq")


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed data: a third of the rows share a key and timestamp, and a sixth have a null key.

    The ``rare`` column is mostly null.
    """
    row_id = F.col("id")
    return spark.range(ROW_COUNT).select(
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 6 != 1, (row_id % 500).cast("string"))
        .alias("key"),
        from_micros(
            F.when(row_id % 3 == 0, 123_456).otherwise(
                F.pmod(F.xxhash64(row_id), 2_000)
            )
        ).alias("ts"),
        F.xxhash64(row_id, F.lit(1)).alias("seq"),
        F.when(F.pmod(F.xxhash64(row_id, F.lit(2)), 700) == 0, row_id).alias("rare"),
        F.when(row_id % 5 != 0, row_id % 101 - 50).alias("value"),
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
@pytest.mark.parametrize(
    "method", ["previous", "following", "running_sum", "greatest_before", "last_known"]
)
def test_ordered_rows_match_builtin_window_functions(skewed, keys, method):
    window = Window.partitionBy(*keys).orderBy(*ORDER)
    window_fn = {
        "previous": lambda column: F.lag(column).over(window),
        "following": lambda column: F.lead(column).over(window),
        "running_sum": lambda column: F.coalesce(F.sum(column).over(window), F.lit(0)),
        "greatest_before": lambda column: F.max(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "last_known": lambda column: F.last(column, ignorenulls=True).over(window),
    }[method]
    result = getattr(OrderedRows.of(skewed, keys, ORDER), method)(a="value", b="rare")
    assert_same_rows(
        result.rows,
        skewed.withColumns({"a": window_fn("value"), "b": window_fn("rare")}),
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_slices_do_not_exceed_average_partition_size(spark, skewed, keys):
    sizes_df = (
        OrderedRows.of(skewed, keys, ORDER).sliced.groupBy(*keys, SLICE_COLUMN).count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] <= ROW_COUNT / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_ordered_rows_skip_slicing_without_hot_keys(spark):
    uniform_df = spark.range(ROW_COUNT).withColumn("key", F.col("id") % 1_000)
    assert not OrderedRows.of(uniform_df, ["key"], ["id"]).has_cuts


def test_join_with_own_aggregate_splits_hot_key_only_with_allow_skew_join(spark):
    # These settings make a few thousand rows behave like a table that is too large to broadcast.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    df = session.range(ROW_COUNT, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    totals_df = df.groupBy("key").count()

    def get_max_partition_size(right_df):
        rows = df.join(right_df, "key").select(F.spark_partition_id(), "*").collect()
        return max(Counter(row[0] for row in rows).values())

    assert get_max_partition_size(totals_df) >= ROW_COUNT / 3
    assert get_max_partition_size(allow_skew_join(totals_df)) < ROW_COUNT / 10


def test_as_of_join_matches_latest_state_at_or_before_each_row(spark):
    df = spark.sql(
        "VALUES ('a', 1), ('a', 2), ('a', 4), ('a', 5), ('b', 9) AS rows (key, ts)"
    )
    history_df = spark.sql(
        "VALUES ('a', 2, 2, 'won'), ('a', 2, 1, 'lost'), ('a', 5, 0, NULL) AS h (key, ts, seq, state)"
    )
    joined_df = as_of_join(df, history_df, ["key"], "state", tiebreak=["seq"])
    assert_same_rows(
        joined_df,
        [
            ("a", 1, None),
            ("a", 2, "won"),
            ("a", 4, "won"),
            ("a", 5, None),
            ("b", 9, None),
        ],
    )


def test_detect_changes_includes_reverts_to_earlier_values(spark):
    updates_df = spark.sql(
        "VALUES (1, 1, 'x'), (1, 2, 'y'), (1, 3, 'y'), (1, 4, 'x'), (2, 5, 'x') AS u (key, seq, v)"
    )
    prior_df = spark.sql("VALUES (1, 'x'), (3, 'z') AS b (key, v)")
    assert_same_rows(
        detect_changes(updates_df, prior_df, ["key"], ["seq"], ["v"]).select("seq"),
        [(2,), (4,), (5,)],
    )


def test_with_island_groups_adjacent_and_nested_intervals(spark):
    intervals_df = spark.sql(
        "VALUES (0, 10), (2, 3), (5, 6), (10, 11), (12, 13) AS i (lo, hi)"
    )
    assert [
        row.island
        for row in sorted(with_island(intervals_df, [], "lo", "hi").collect())
    ] == [1, 1, 1, 1, 2]


def test_percentiles_are_exact_on_a_hot_key(skewed):
    actual_df = exact_percentiles(
        skewed.dropna(subset="key"), ["key"], "seq", F.lit(1), {"p25": 25, "p50": 50}
    )
    percentile_exprs = (
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY seq)") for q in (0.25, 0.5)
    )
    expected_df = skewed.dropna(subset="key").groupBy("key").agg(*percentile_exprs)
    assert_same_rows(
        actual_df.selectExpr("key", "double(p25)", "double(p50)"), expected_df
    )


def test_time_spans_cover_all_rows_and_skip_largest_gaps(spark):
    df = spark.range(40).select(
        from_micros(F.col("id") * F.col("id") * 86_400_000_001).alias("ts")
    )
    spans = compute_time_spans(df, "ts", margin=timedelta(hours=1))
    assert len(spans) == MAX_SPANS
    assert spans[0][0] == datetime(1969, 12, 31, 23)
    assert all(end - start == timedelta(hours=2) for start, end in spans[1:])
    assert df.where(in_spans("ts", spans)).count() == 40
    assert df.where(in_spans("ts", compute_time_spans(df.limit(0), "ts"))).isEmpty()


def test_force_skew_join_splits_hot_key_before_aggregation_with_default_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    df = session.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 50 = 0, id, 0) AS key", "id"
    )
    joined_df = df.join(allow_skew_join(df.groupBy("key").count()), "key")

    def uses_skew_join(input_df):
        totals_df = input_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        assert len(totals_df.collect()) == 2_000
        return "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(force_skew_join(joined_df)) and not uses_skew_join(joined_df)


def test_collect_pushdown_keys_finds_all_keys_despite_leading_duplicates(spark):
    def make_keys(null_count, non_null_count):
        return spark.range(-null_count, non_null_count, 1, 3).selectExpr(
            "if(id >= 0, id, NULL) AS key"
        )

    assert collect_pushdown_keys(make_keys(0, 0)) == []
    for null_count in (2, 50_000):
        expected = [(None,), *((key,) for key in range(MAX_PUSHED_KEYS - 1))]
        assert_same_rows(
            collect_pushdown_keys(make_keys(null_count, MAX_PUSHED_KEYS - 1)), expected
        )
        assert collect_pushdown_keys(make_keys(null_count, MAX_PUSHED_KEYS)) is None
