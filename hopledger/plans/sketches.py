"""Approximate aggregations using mergeable sketches, where exact results would require a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.amounts import sum_or_zero
from hopledger.functions.times import to_utc_date
from hopledger.plans.traffic import rollup_by_period
from hopledger.sources.table import Table

# Bounds the quantile rank error to 1/1000 of a channel's forward count.
QUANTILE_ACCURACY = 1_000

# 2^14 HyperLogLog registers: about 16 kB per day, with a standard error of 0.8 percent.
ROUTE_SKETCH_BITS = 14


def estimate_forward_sizes(forwards: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate p50, p90 and p99 of amounts per outgoing channel."""
    amount_column = "outgoing_amount_msat"
    percentiles = (50, 90, 99)
    size_stats = forwards.groupBy(F.col("outgoing_channel_id").alias("chan_id")).agg(
        F.count("*").alias("forward_count"),
        F.min(amount_column).alias("min_msat"),
        F.max(amount_column).alias("max_msat"),
        F.percentile_approx(
            amount_column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
        ).alias("found"),
    )
    percentile_columns = {
        f"p{p}_msat": F.col("found")[index] for index, p in enumerate(percentiles)
    }
    return size_stats.withColumns(percentile_columns).drop("found")


def build_daily_route_sketches(forwards: DataFrame) -> DataFrame:
    """Build one row per day with the forward count and a HyperLogLog sketch of the channel pairs used."""
    route_hash = F.xxhash64("incoming_channel_id", "outgoing_channel_id")
    return forwards.groupBy(to_utc_date("ts").alias("utc_date")).agg(
        F.count("*").alias("forward_count"),
        F.hll_sketch_agg(route_hash, ROUTE_SKETCH_BITS).alias("sketch"),
    )


def route_sketches_table(spark: SparkSession, path: str) -> Table:
    """Return the table for ``build_daily_route_sketches`` output. Sketches of new forwards can be appended."""
    return Table(
        spark,
        path,
        "utc_date date, forward_count bigint, sketch binary",
        time_column="utc_date",
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate the number of distinct channel pairs per day, per month and overall."""
    return rollup_by_period(
        sketches,
        sum_or_zero("forward_count").alias("forward_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
    )
