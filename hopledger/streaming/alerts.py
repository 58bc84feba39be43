"""Streaming alerts for stuck HTLCs, failure bursts and flapping channels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.columns import fill_null
from hopledger.functions.times import NANOS_PER_SECOND, from_nanos
from hopledger.operators.intervals import with_island
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.selection import filter_by_ids
from hopledger.plans.htlcs import (
    FAILURE_KINDS,
    RESULT_KINDS,
    min_event_timestamp,
    filter_forwarding_events,
)
from hopledger.schemas import ATTEMPT_KEY, INACTIVE
from hopledger.session import cut_lineage, store_with_metrics
from hopledger.sources import messages
from hopledger.sources.keyed_table import KeyedTable
from hopledger.sources.table import Table
from hopledger.streaming.runner import StreamJob

_ATTEMPT_COLUMNS = ", ".join(f"{name} bigint" for name in ATTEMPT_KEY)
_RUN_KEY = ("chan_id", "ended", "end_ns", "target")


class StuckHtlcDetector(StreamJob):
    """Flags forwarding attempts that were not resolved within ``timeout_seconds`` of their offer.

    A state table stores each attempt's first offer and result, and a batch looks up only its own attempts.
    Attempts that are pending or resolved after the timeout are also stored in the alerts table, and are deleted
    from it if a late event shows they resolved in time. Pending time is measured against the feed's maximum
    event time, which is stored separately so that advancing it does not rewrite any attempts.
    """

    feed, name = "htlc_feed", "stuck_htlcs"

    def __init__(self, path: str, spark: SparkSession, timeout_seconds: int = 600):
        super().__init__(path)
        schema = f"{_ATTEMPT_COLUMNS}, offered_ns bigint, resolved_ns bigint, amount_msat bigint"
        self._attempts = KeyedTable(spark, f"{path}/attempts", schema, ATTEMPT_KEY)
        self._watched = KeyedTable(spark, f"{path}/{self.name}", schema, ATTEMPT_KEY)
        self._clock = Table(spark, f"{path}/clock", "timestamp_ns bigint")
        self._patience_ns = timeout_seconds * NANOS_PER_SECOND

    def prepare(self, raw_batch: DataFrame) -> DataFrame:
        return raw_batch.select(
            "timestamp_ns", "event_type", "kind", *ATTEMPT_KEY, "outgoing_amt_msat"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        amount = fill_null(
            F.max(F.when(F.col("kind") == "offer", F.col("outgoing_amt_msat"))), 0
        )
        updates = filter_forwarding_events(batch).groupBy(*ATTEMPT_KEY)
        updates = updates.agg(
            min_event_timestamp("offer"), min_event_timestamp(*RESULT_KINDS), amount
        )
        existing = self._attempts.lookup(updates.select(*ATTEMPT_KEY))
        merged = existing.union(updates).groupBy(*ATTEMPT_KEY)
        merged = merged.agg(
            F.min("offered_ns"), F.min("resolved_ns"), F.max("amount_msat")
        )
        self._attempts.upsert(merged.toDF(*existing.columns), label)

        offered = self._attempts.upserted_by(label).where("offered_ns IS NOT NULL")
        pending_or_overdue = offered.where(
            F.col("resolved_ns").isNull() | self._is_overdue_at(F.col("resolved_ns"))
        )
        self._watched.swap(
            self._watched.lookup(offered.select(*ATTEMPT_KEY)),
            pending_or_overdue,
            label,
        )
        event_times = self._clock.read().union(batch.select("timestamp_ns"))
        self._clock.replace(
            event_times.agg(F.max("timestamp_ns").alias("timestamp_ns")), label
        )

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self._watched.read().where(
            self._is_overdue_at(F.coalesce("resolved_ns", self._clock.read().scalar()))
        )

    def _is_overdue_at(self, time_ns: Column) -> Column:
        return time_ns - F.col("offered_ns") > self._patience_ns


class FailureBurstDetector(StreamJob):
    """Detects bursts of at least ``min_failures`` failed attempts on one incoming channel, a sign of probing.

    Failures at most ``gap_seconds`` apart are sessionized into one run. Every run, however short, is stored as one
    summary per target (outgoing channel). A batch merges its new failures with the summaries they could extend,
    so a late failure may merge two bursts, and the cost does not grow with the length of a burst.
    """

    feed, name = "htlc_feed", "failure_bursts"

    def __init__(
        self,
        path: str,
        spark: SparkSession,
        gap_seconds: int = 60,
        min_failures: int = 10,
    ):
        super().__init__(path)
        run_ddl = "chan_id bigint, start_ns bigint, end_ns bigint, failures bigint"
        self._bursts = KeyedTable(
            spark,
            f"{path}/{self.name}",
            f"{run_ddl}, targets bigint",
            ["chan_id", "start_ns"],
        )
        self._runs = KeyedTable(
            spark,
            f"{path}/runs",
            f"{run_ddl}, target bigint, ended timestamp_ntz",
            _RUN_KEY,
            time_column="ended",
        )
        failure_schema = f"ts timestamp_ntz, timestamp_ns bigint, {_ATTEMPT_COLUMNS}"
        self._failures = Table(
            spark, f"{path}/failures", failure_schema, "ts", grain="week"
        )
        self._gap_ns = gap_seconds * NANOS_PER_SECOND
        self._min_failures = min_failures

    def prepare(self, raw_batch: DataFrame) -> DataFrame:
        failures = filter_forwarding_events(raw_batch).where(
            F.col("kind").isin(*FAILURE_KINDS)
        )
        return failures.select(
            from_nanos("timestamp_ns").alias("ts"), "timestamp_ns", *ATTEMPT_KEY
        ).distinct()

    def apply(self, batch: DataFrame, label: str) -> None:
        if self._runs.has(label):
            return
        self._failures.append(
            batch.join(self._failures.read_near(batch), batch.columns, "left_anti"),
            label,
        )
        new_failures = self._failures.added_by(label).selectExpr(
            "incoming_channel_id AS chan_id",
            "timestamp_ns AS start_ns",
            "timestamp_ns AS end_ns",
            "1L AS failures",
            "outgoing_channel_id AS target",
            "incoming_htlc_id",
        )
        cutoffs = new_failures.groupBy("chan_id").agg(
            (F.min("start_ns") - self._gap_ns).alias("since_ns")
        )
        cutoffs, since_ns = store_with_metrics(cutoffs, fill_null(F.min("since_ns"), 0))
        existing = self._runs.lookup(
            cutoffs.select("chan_id"), start=from_nanos(F.lit(max(since_ns, 0)))
        )
        affected = cut_lineage(
            existing.join(cutoffs, "chan_id")
            .where("end_ns >= since_ns")
            .drop("since_ns")
        )
        runs = cut_lineage(
            self._merged(
                affected.drop("ended").unionByName(
                    new_failures, allowMissingColumns=True
                )
            )
        )
        # Commit the run summaries last, because a retry must read their previous state.
        self._bursts.swap(self._bursts_among(affected), self._bursts_among(runs), label)
        self._runs.swap(affected, runs, label)

    def read(self) -> DataFrame:
        """Return all detected bursts, including ongoing ones."""
        return self._bursts.read()

    def _merged(self, summaries: DataFrame) -> DataFrame:
        session_end = F.col("end_ns") + self._gap_ns
        run_key = ["chan_id", "island"]
        bounds = F.min("start_ns").alias("start_ns"), F.max("end_ns").alias("end_ns")
        islands = with_island(
            summaries,
            ["chan_id"],
            "start_ns",
            session_end,
            tiebreak=["target", "incoming_htlc_id"],
        )
        per_target = cut_lineage(
            islands.groupBy(*run_key, "target").agg(
                *bounds, F.sum("failures").alias("failures")
            )
        )
        runs = allow_skew_join(per_target.groupBy(*run_key).agg(*bounds))
        return (
            per_target.drop("start_ns", "end_ns")
            .join(runs, run_key)
            .withColumn("ended", from_nanos("end_ns"))
        )

    def _bursts_among(self, summaries: DataFrame) -> DataFrame:
        runs = summaries.groupBy("chan_id", "start_ns", "end_ns")
        run_totals = runs.agg(
            F.sum("failures").alias("failures"), F.count("*").alias("targets")
        )
        return run_totals.where(F.col("failures") >= self._min_failures)


class FlappingChannelDetector(StreamJob):
    """Flags channels that went inactive at least ``min_drops`` times within a one-hour window.

    The window slides every 15 minutes. Messages are deduplicated by channel and timestamp.
    """

    feed, name = "channel_feed", "flapping_channels"
    key = ("chan_point", "window_start")

    def __init__(self, path: str, spark: SparkSession, min_drops: int = 3):
        super().__init__(path)
        schema = """
            chan_point string, window_start timestamp_ntz, drops bigint,
            first_ts timestamp_ntz, last_ts timestamp_ntz"""
        self._alerts = KeyedTable(
            spark, f"{path}/{self.name}", schema, self.key, time_column="window_start"
        )
        self._drops = Table(
            spark, f"{path}/drops", "chan_point string, ts timestamp_ntz", "ts"
        )
        self._min_drops = min_drops

    def prepare(self, raw_batch: DataFrame) -> DataFrame:
        inactive_events = messages.parse_channel_events(raw_batch).where(
            F.col("event_type") == INACTIVE
        )
        return inactive_events.select("chan_point", "ts").dropna()

    def apply(self, batch: DataFrame, label: str) -> None:
        self._drops.append(batch.distinct(), label)
        nearby_events = self._drops.read_near(batch, margin=timedelta(hours=1))
        alerts = (
            _assign_sliding_windows(
                filter_by_ids(
                    nearby_events, "chan_point", batch.select("chan_point")
                ).distinct()
            )
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("drops"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
            .where(F.col("drops") >= self._min_drops)
        )
        affected_windows = _assign_sliding_windows(batch).select(*self.key).distinct()
        self._alerts.upsert(
            alerts.join(affected_windows, list(self.key), "left_semi"), label
        )

    def read(self) -> DataFrame:
        """Return all alerts, one per channel and window."""
        return self._alerts.read()


def _assign_sliding_windows(events: DataFrame) -> DataFrame:
    windows = events.select(
        "chan_point", "ts", F.window("ts", "60 minutes", "15 minutes")
    )
    return windows.withColumn("window_start", F.col("window.start"))
