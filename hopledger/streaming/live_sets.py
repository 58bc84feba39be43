"""Tables of open channels and known peers, updated incrementally from the channel feed.

Each micro-batch looks up the rows for its keys and upserts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.operators.picks import get_earliest_per_key
from hopledger.plans.channels import open_channels, filter_open_close_events
from hopledger.schemas import OPEN
from hopledger.sources import messages
from hopledger.sources.keyed_table import KeyedTable
from hopledger.streaming.runner import StreamJob


class LiveOpenChannels(StreamJob):
    """Tracks open/close events, starting from the channels that are open according to ``channel_event``.

    ``is_open`` reflects the event type of a channel's latest message. ``is_listed`` toggles on every
    message regardless of type; a mismatch indicates a duplicate or missing message.
    """

    feed, name = "channel_feed", "open_channels"

    def __init__(self, path: str, channel_event: DataFrame):
        super().__init__(path)
        schema = """
            chan_point string, was_open boolean, messages bigint,
            last struct<ts: timestamp_ntz, feed_seq: bigint, is_open: boolean>"""
        self._table = KeyedTable(
            channel_event.sparkSession, f"{path}/{self.name}", schema, ["chan_point"]
        )
        initial_state = {"was_open": F.lit(True), "messages": F.lit(0).cast("long")}
        self._table.initialize(open_channels(channel_event).withColumns(initial_state))

    def prepare(self, raw_batch: DataFrame) -> DataFrame:
        events = filter_open_close_events(
            messages.parse_channel_events(raw_batch)
        ).where(F.col("chan_point") != "")
        message = F.struct(
            "ts", "feed_seq", (F.col("event_type") == OPEN).alias("is_open")
        )
        return events.groupBy("chan_point").agg(
            F.count("*").alias("messages"), F.max(message).alias("last")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        combined = self._table.lookup(batch.select("chan_point")).unionByName(
            batch.withColumn("was_open", F.lit(False))
        )
        merged = combined.groupBy("chan_point").agg(
            F.bool_or("was_open"), F.sum("messages"), F.max("last")
        )
        self._table.upsert(merged.toDF(*combined.columns), label)

    def read(self) -> DataFrame:
        """Return every channel that was initially open or has had an open/close event since."""
        is_open = F.coalesce("last.is_open", "was_open")
        is_listed = F.col("was_open") != (F.col("messages") % 2 == 1)
        return (
            self._table.read()
            .withColumns({"is_open": is_open, "is_listed": is_listed})
            .drop("last")
        )


class LiveKnownPeers(StreamJob):
    """Tracks the peers in ``channel_event`` plus the peer of each newly opened channel. Peers are never removed."""

    feed, name = "channel_feed", "known_peers"

    def __init__(self, path: str, channel_event: DataFrame):
        super().__init__(path)
        schema = "pub_key string, from_feed boolean, first_seen timestamp_ntz"
        self._table = KeyedTable(
            channel_event.sparkSession, f"{path}/{self.name}", schema, ["pub_key"]
        )
        self._table.initialize(
            _aggregate_first_seen(
                filter_open_close_events(channel_event), from_feed=False
            )
        )

    def prepare(self, raw_batch: DataFrame) -> DataFrame:
        return _aggregate_first_seen(
            messages.parse_channel_events(raw_batch).where(F.col("event_type") == OPEN),
            from_feed=True,
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        existing = self._table.lookup(batch.select("pub_key"))
        self._table.swap(
            existing,
            get_earliest_per_key(
                existing.unionByName(batch), ["pub_key"], ["from_feed", "first_seen"]
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Return every peer with the source and timestamp of its first appearance."""
        return self._table.read()


def _aggregate_first_seen(events: DataFrame, from_feed: bool) -> DataFrame:
    by_peer = events.where(F.col("pub_key") != "").groupBy("pub_key")
    return by_peer.agg(F.min("ts").alias("first_seen")).withColumn(
        "from_feed", F.lit(from_feed)
    )
