"""Helpers for node announcement fields: alias, color, addresses and features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import with_defaults

ANNOUNCEMENT_COLUMNS = ("alias", "color", "node_addresses", "features")


def with_canonical_announcement(df: DataFrame) -> DataFrame:
    """Normalize the announcement columns so that equivalent announcements compare equal.

    Nulls become defaults, and features are deduplicated and sorted. Addresses keep their order and duplicates.
    """
    return with_defaults(df, *ANNOUNCEMENT_COLUMNS).withColumn(
        "features", F.sort_array(F.array_distinct("features"))
    )


def announcement_summary_columns() -> list[Column]:
    """Return the summary columns of a canonical announcement: alias, color, address strings and feature bits."""
    return [
        F.col("alias"),
        F.col("color"),
        F.col("node_addresses.addr").alias("addrs"),
        F.array_distinct("features.feature_bit").alias("feature_bits"),
    ]
