"""Filter or flag rows by membership in a set of IDs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hopledger.functions.columns import fill_null
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.small import coalesce_if_small

# A small collection of IDs, or a single-column DataFrame of any size.
Ids = Collection[int] | Collection[str] | DataFrame

# With more keys than this, a pushed-down filter would match most pages of a table anyway.
MAX_PUSHED_KEYS = 500

# Enough rows to detect more than MAX_PUSHED_KEYS distinct keys, even if each has several duplicates.
_PROBE_ROWS = 8 * MAX_PUSHED_KEYS


def collect_pushdown_keys(keys_df: DataFrame) -> list[Row] | None:
    """Collect the distinct keys, or return ``None`` if there are too many for predicate pushdown.

    Probing the first rows usually suffices: they either cover the whole input or already contain
    too many keys. Otherwise, this falls back to a full scan.
    """
    probe_rows = keys_df.take(_PROBE_ROWS)
    distinct_keys = list(dict.fromkeys(probe_rows))
    if len(probe_rows) == _PROBE_ROWS and len(distinct_keys) <= MAX_PUSHED_KEYS:
        distinct_keys = keys_df.distinct().limit(MAX_PUSHED_KEYS + 1).collect()
    return distinct_keys if len(distinct_keys) <= MAX_PUSHED_KEYS else None


def build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a predicate for page skipping that selects a superset of the rows matching ``keys_df``."""
    pushdown_keys = collect_pushdown_keys(keys_df)
    predicate = F.lit(True)
    for name in () if pushdown_keys is None else keys_df.columns:
        predicate &= F.col(name).isin({row[name] for row in pushdown_keys})
    return predicate


def prepare_join_keys(keys_df: DataFrame) -> DataFrame:
    """Deduplicate the keys and prepare them for a join with a potentially skewed table."""
    return allow_skew_join(coalesce_if_small(keys_df).distinct())


def filter_by_ids(df: DataFrame, id_col: str, ids: Ids | None) -> DataFrame:
    """Return the rows whose ``id_col`` is in ``ids``. ``None`` keeps all rows; duplicate IDs have no effect."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return df.join(prepare_join_keys(ids.toDF(id_col)), id_col, "left_semi").select(
            *df.columns
        )
    return df.where(F.col(id_col).isin(list(ids)))


def with_membership(
    df: DataFrame, id_col: str, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``id_col`` is in the single-column DataFrame ``ids``."""
    members = prepare_join_keys(ids.toDF(id_col)).withColumn(flag_col, F.lit(True))
    return df.join(members, id_col, "left").select(
        *df.columns, fill_null(flag_col, False).alias(flag_col)
    )
