"""Backfill forwards that occurred while the collector was stopped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.amounts import sum_or_zero
from hopledger.functions.columns import fill_null
from hopledger.functions.times import NANOS_PER_SECOND
from hopledger.sources import messages
from hopledger.sources.table import Table
from hopledger.sources.warehouse import INGESTED, append_deduplicated


def compute_cursor(forwards_df: DataFrame) -> DataFrame:
    """Return a single row with ``cursor_ns``: the latest forward's timestamp, or 0 if the input is empty."""
    return forwards_df.agg(fill_null(F.max("time_ns"), 0).alias("cursor_ns"))


def read_forward_cursor(forwards_table: Table) -> int:
    """Return the table's cursor, scanning only its latest time partition."""
    return compute_cursor(forwards_table.read_newest_period()).first().cursor_ns


def catch_up_forwards(forwards_table: Table, feed_df: DataFrame) -> DataFrame:
    """Append forwards at or after the cursor (truncated to the second) and return a one-row run summary.

    ``left_behind`` counts older forwards missing from the table. Only streaming ingestion loads those.
    """
    cursor_ns = read_forward_cursor(forwards_table)
    incoming_df = messages.forwards(feed_df).withColumn("origin", F.lit(INGESTED))
    in_backfill_range = F.col("time_ns") >= cursor_ns - cursor_ns % NANOS_PER_SECOND
    backfill_df = incoming_df.where(in_backfill_range)
    older_df = incoming_df.where(~in_backfill_range)
    label = forwards_table.new_label("catch-up")
    append_deduplicated(forwards_table, backfill_df, ["time_ns"], label)

    missing_df = (
        older_df.select("time_ns")
        .distinct()
        .join(forwards_table.read_near(older_df), "time_ns", "left_anti")
    )
    append_stats_df = forwards_table.added_by(label).agg(
        F.count("*").alias("appended"), sum_or_zero("fee_msat").alias("fee_msat")
    )
    return append_stats_df.withColumn("fetched", _count_subquery(backfill_df)).select(
        F.lit(cursor_ns).cast("long").alias("cursor_before_ns"),
        "fetched",
        "appended",
        (F.col("fetched") - F.col("appended")).alias("ignored"),
        _count_subquery(missing_df).alias("left_behind"),
        F.col("fee_msat").alias("appended_fee_msat"),
        F.lit(read_forward_cursor(forwards_table))
        .cast("long")
        .alias("cursor_after_ns"),
    )


def _count_subquery(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
