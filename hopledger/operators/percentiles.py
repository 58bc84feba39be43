"""Exact percentiles per key, without collecting all of a key's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.amounts import to_decimal
from hopledger.functions.columns import ColumnOrName
from hopledger.operators.joins import force_skew_join, allow_skew_join
from hopledger.operators.ordered import OrderedRows


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: ColumnOrName,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact weighted percentiles of ``value_col`` per key, ignoring nulls.

    ``percentiles`` maps each output column name to a percentage. The result is the smallest value
    whose cumulative weight is at least that percentage of the total.
    """
    non_null = df.where(F.col(value_col).isNotNull())
    weights = non_null.groupBy(*keys, value_col).agg(F.sum(weight).alias("_weight"))
    histogram = OrderedRows.checkpointed(weights, keys, [value_col])
    totals = histogram.rows.groupBy(*keys).agg(F.sum("_weight").alias("_total"))
    cumulative = histogram.running_sum(_so_far="_weight").rows
    percentile_aggs = (
        F.min(
            F.when(
                to_decimal("_so_far") * 100 >= to_decimal("_total") * percent,
                F.col(value_col),
            )
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        force_skew_join(cumulative.join(allow_skew_join(totals), list(keys)))
        .groupBy(*keys)
        .agg(*percentile_aggs)
    )
