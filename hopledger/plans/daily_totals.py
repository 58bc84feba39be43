"""Daily totals per channel, updated incrementally with new and late-arriving forwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.amounts import sum_or_zero
from hopledger.functions.times import to_utc_date
from hopledger.plans.forwarding import explode_sides
from hopledger.sources import messages
from hopledger.sources.data_folder import DataFolder
from hopledger.sources.keyed_table import KeyedTable
from hopledger.sources.warehouse import (
    exclude_ingested_rows,
    append_deduplicated,
    forward_ledger,
)

_SCHEMA = """
    utc_date date, chan_id bigint, count_in bigint, amount_in_msat bigint, fee_in_msat bigint,
    count_out bigint, amount_out_msat bigint, fee_out_msat bigint, merged_uses bigint"""
_KEY = ("utc_date", "chan_id")


def _aggregate_by_channel_day(forwards: DataFrame, merged: bool) -> DataFrame:
    """Aggregate forwards by channel and UTC date, weighted by ``sign``: 1 to add, -1 to retract."""
    sign = F.col("sign")
    measures = []
    for side, side_filter in (("in", ~F.col("is_out")), ("out", F.col("is_out"))):
        measures += [
            sum_or_zero(sign, side_filter).alias(f"count_{side}"),
            sum_or_zero(sign * F.col("amount_msat"), side_filter).alias(
                f"amount_{side}_msat"
            ),
            sum_or_zero(sign * F.col("fee_msat"), side_filter).alias(
                f"fee_{side}_msat"
            ),
        ]
    by_channel_day = explode_sides(forwards).groupBy(
        to_utc_date("ts").alias("utc_date"), "chan_id"
    )
    return by_channel_day.agg(
        *measures, sum_or_zero(sign, F.lit(merged)).alias("merged_uses")
    )


class DailyTotals:
    """Daily totals stored under ``path``, initialized from the forwards in ``source`` and updated by ``merge``."""

    def __init__(self, source: DataFolder, path: str):
        spark = source.spark
        initial_forwards = exclude_ingested_rows(source.read("forwards"))
        self._source = source
        self._totals = KeyedTable(
            spark, f"{path}/totals", _SCHEMA, _KEY, time_column="utc_date"
        )
        self._merged = forward_ledger(spark, f"{path}/merged_forwards")
        self._totals.initialize(
            _aggregate_by_channel_day(
                initial_forwards.withColumn("sign", F.lit(1)), merged=False
            )
        )

    def merge(self, forward_feed: DataFrame) -> None:
        """Merge new forwards into the totals, writing only the affected channels and dates.

        New forwards are first appended to a ledger, which makes the merge idempotent. If an interrupted
        merge committed to the ledger without updating the totals, that commit is applied first.
        """
        self._add_last_ledger_entry()
        batch = messages.forwards(forward_feed)
        new_forwards = batch.join(
            exclude_ingested_rows(self._source.read_near("forwards", batch)),
            "time_ns",
            "left_anti",
        )
        append_deduplicated(
            self._merged, new_forwards, ["time_ns"], self._merged.new_label("feed")
        )
        self._add_last_ledger_entry()

    def read(self) -> DataFrame:
        """Return the totals, with ``merge_action`` showing how each row has changed since the initial load."""
        merged_count = F.col("merged_uses")
        action = F.when(merged_count == 0, "unchanged").when(
            merged_count < F.col("count_in") + F.col("count_out"), "updated"
        )
        return (
            self._totals.read()
            .withColumn("merge_action", action.otherwise("inserted"))
            .drop("merged_uses")
        )

    def _add_last_ledger_entry(self) -> None:
        for commit in self._merged.commits()[-1:]:
            if commit.is_append and not self._totals.has(commit.label):
                self._totals.add(
                    _aggregate_by_channel_day(
                        self._merged.changes_by(commit.label), merged=True
                    ),
                    commit.label,
                )
