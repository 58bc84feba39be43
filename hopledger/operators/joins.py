"""Keep joins eligible for adaptive query execution (AQE) skew handling, in any Spark session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopledger.session import get_shuffle_partitions


def allow_skew_join(aggregated: DataFrame) -> DataFrame:
    """Enable AQE skew handling for a join with a DataFrame that was aggregated by the join key.

    Spark splits a skewed key only if both sides come directly from a shuffle. It would otherwise reuse the
    aggregation's partitioning and send all rows of the hot key to one task. Coalescing to the same
    number of partitions moves no data, but hides that partitioning from the planner.
    """
    return aggregated.coalesce(get_shuffle_partitions(aggregated.sparkSession))


def force_skew_join(joined: DataFrame) -> DataFrame:
    """Enable AQE skew handling for a join whose result is then grouped by the join key.

    By default, Spark does not split a skewed key if the aggregation would need an extra shuffle. Coalescing to
    the maximum partition count moves no data, but makes the planner add that shuffle regardless.
    """
    return joined.coalesce(2**31 - 1)
