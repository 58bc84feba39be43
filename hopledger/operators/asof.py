"""As-of (point-in-time) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.operators.ordered import OrderedRows


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiebreak: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add ``value_col`` from the key's latest history row at or before each row's ``ts``, or null if there is none.

    The inputs are unioned into one timeline per key and forward-filled, which costs a single sort and
    never matches a row to multiple history rows. ``tiebreak`` lists columns from either input that
    order rows with equal timestamps; among history rows, the highest takes precedence. Pass the
    combined ``row_count`` of both inputs if it is known.
    """
    states = history.withColumns(
        {"_is_row": F.lit(False), "_state": F.struct(value_col)}
    ).drop(value_col)
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        states, allowMissingColumns=True
    )
    filled = OrderedRows.of(
        timeline, keys, ["ts", "_is_row", *tiebreak], row_count
    ).last_known(_in_force="_state")
    return filled.rows.where("_is_row").select(*df.columns, f"_in_force.{value_col}")
