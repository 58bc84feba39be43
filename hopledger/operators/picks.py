"""Deduplicate to one row per key, or reduce a table to a single value.

These use aggregations rather than windows. Each task partially aggregates its rows before the
shuffle, so a key with millions of rows or duplicates does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import ColumnOrName

# History tables are ordered by timestamp, with write order as the tiebreaker.
HISTORY_ORDER = ("ts", "seq")


def _pick_row_per_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(values, F.struct(*order)).alias("picked")
    )
    return deduplicated.select(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName] = HISTORY_ORDER
) -> DataFrame:
    """Return the last row for each key according to ``order``, with all columns."""
    return _pick_row_per_key(F.max_by, df, keys, order)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key according to ``order``, with all columns."""
    return _pick_row_per_key(F.min_by, df, keys, order)


def max_ts_subquery(df: DataFrame) -> Column:
    """Return the maximum ``ts`` as a scalar subquery. Reports use it as the current time."""
    return df.agg(F.max("ts")).scalar()
