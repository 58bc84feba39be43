"""Gaps-and-islands grouping of overlapping or nearby intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import ColumnOrName, fill_null
from hopledger.operators.ordered import OrderedRows


def with_island(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    reach: ColumnOrName,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add an ``island`` column that numbers each key's groups of connected intervals, starting at 1.

    An interval belongs to the current island if it starts at or before the ``reach`` of any earlier interval.
    Set ``reach`` to the interval's end plus the maximum allowed gap, if any.
    """
    is_new_island = fill_null(F.col(start_col) > F.col("_reached"), True)
    return (
        OrderedRows.checkpointed(intervals, keys, [start_col, *tiebreak])
        .greatest_before(_reached=reach)
        .running_sum(island=is_new_island.cast("long"))
        .rows.drop("_reached")
    )
