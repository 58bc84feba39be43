"""Avoid shuffles for small inputs, such as a single poll's batch, without changing results."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A single task can process this much data faster than Spark can start a shuffle.
SMALL_BYTES = 1 << 20
MAX_SMALL_ROWS = 50_000


def is_small(df: DataFrame) -> bool:
    """Return whether plan statistics show that the inputs of ``df`` total at most ``SMALL_BYTES``."""
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(
            int(plan_leaves.apply(i).stats().sizeInBytes())
            for i in range(plan_leaves.size())
        )
        <= SMALL_BYTES
    )


def coalesce_if_small(df: DataFrame, count: int | None = None) -> DataFrame:
    """Coalesce a small ``df`` to one partition so that later sorts and aggregations need no shuffle.

    Size is determined by the row ``count`` if given, otherwise by the size of the inputs.
    """
    return (
        df.coalesce(1)
        if (is_small(df) if count is None else count <= MAX_SMALL_ROWS)
        else df
    )
