"""Forwarding aggregates, updated incrementally from the forward feed.

The feed replays forwards with unbounded lateness, so streaming state could never be evicted.
Each job instead deduplicates against a time-partitioned ledger of processed forwards, and a batch reads only
the part of the ledger near its own timestamps.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.amounts import sum_msat
from hopledger.functions.times import truncate_to_hour
from hopledger.operators.joins import force_skew_join, allow_skew_join
from hopledger.plans.channels import get_channel_peers, with_peer
from hopledger.plans.forwarding import measures_in_msat, measures_in_sat, explode_sides
from hopledger.sources import messages
from hopledger.sources.data_folder import DataFolder
from hopledger.sources.keyed_table import KeyedTable
from hopledger.sources.warehouse import append_deduplicated, forward_ledger
from hopledger.streaming.runner import StreamJob


class PeerTotals(StreamJob):
    """Maintains inbound and outbound totals per peer.

    Totals are stored per channel and joined to peers at read time, using the current channel history in ``source``.
    If a channel's open event is stored after its first forwards, all its totals move from peer '' to the actual peer.
    """

    feed, name = "forward_feed", "peer_totals"

    def __init__(self, path: str, source: DataFolder):
        super().__init__(path)
        schema = """
            chan_id bigint, is_out boolean, amount_msat decimal(38,0), fee_msat decimal(38,0), forward_count bigint"""
        self._side_totals = KeyedTable(
            source.spark, f"{path}/{self.name}_sides", schema, ["chan_id", "is_out"]
        )
        self._counted = forward_ledger(source.spark, f"{path}/{self.name}_forwards")
        self._source = source

    def apply(self, batch: DataFrame, label: str) -> None:
        append_deduplicated(self._counted, messages.forwards(batch), ["time_ns"], label)
        sign = F.col("sign")
        deltas = (
            explode_sides(self._counted.changes_by(label))
            .groupBy("chan_id", "is_out")
            .agg(
                sum_msat(sign * F.col("amount_msat")).alias("amount_msat"),
                sum_msat(sign * F.col("fee_msat")).alias("fee_msat"),
                F.sum(sign).alias("forward_count"),
            )
        )
        self._side_totals.add(deltas, label)

    def read(self) -> DataFrame:
        """Return the current totals per peer, in sat."""
        totals_with_peer = with_peer(
            self._side_totals.read(),
            get_channel_peers(self._source.read("channel_event")),
        )
        return (
            totals_with_peer.groupBy("pub_key")
            .agg(*measures_in_msat())
            .select("pub_key", *measures_in_sat())
        )


class HourlyForwards(StreamJob):
    """Maintains the forward count, volume, maximum amount and fees per outgoing channel and clock hour."""

    feed, name = "forward_feed", "hourly_forwards"
    key = ("hour_start", "chan_id")

    def __init__(self, path: str, spark: SparkSession):
        super().__init__(path)
        schema = """
            hour_start timestamp_ntz, chan_id bigint, forward_count bigint, amount_msat bigint,
            max_amount_msat bigint, fee_msat bigint"""
        self._hours = KeyedTable(
            spark, f"{path}/{self.name}", schema, self.key, time_column="hour_start"
        )
        self._counted = forward_ledger(spark, f"{path}/{self.name}_forwards")

    def apply(self, batch: DataFrame, label: str) -> None:
        append_deduplicated(self._counted, messages.forwards(batch), ["time_ns"], label)
        changes = self._counted.changes_by(label)
        key_columns = (
            truncate_to_hour("ts").alias("hour_start"),
            F.col("outgoing_channel_id").alias("chan_id"),
        )
        affected_keys = changes.select(*key_columns).distinct()
        candidate_forwards = self._counted.read_near(
            changes, margin=timedelta(hours=1)
        ).select("*", *key_columns)
        recomputed_totals = (
            force_skew_join(
                candidate_forwards.join(
                    allow_skew_join(affected_keys), list(self.key), "left_semi"
                )
            )
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("forward_count"),
                F.sum("outgoing_amount_msat").alias("amount_msat"),
                F.max("outgoing_amount_msat").alias("max_amount_msat"),
                F.sum("fee_msat").alias("fee_msat"),
            )
        )
        self._hours.swap(self._hours.lookup(affected_keys), recomputed_totals, label)

    def read(self) -> DataFrame:
        """Return all hourly aggregates, including the current partial hour."""
        return self._hours.read()
