"""Streaming ingestion of relevant gossip changes into the node event and routing policy history tables."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopledger.functions.announcements import (
    ANNOUNCEMENT_COLUMNS,
    with_canonical_announcement,
)
from hopledger.operators.changes import detect_changes
from hopledger.operators.joins import force_skew_join, allow_skew_join
from hopledger.operators.picks import HISTORY_ORDER, get_latest_per_key
from hopledger.operators.selection import filter_by_ids
from hopledger.operators.small import coalesce_if_small
from hopledger.plans.nodes import get_own_nodes
from hopledger.schemas import OPEN, POLICY_KEY, POLICY_SETTINGS
from hopledger.session import (
    run_concurrently,
    checkpoint_and_count,
    cut_lineage,
    store_with_metrics,
)
from hopledger.sources import messages
from hopledger.sources.data_folder import DataFolder
from hopledger.sources.messages import FEED_ORDER
from hopledger.sources.table import Table
from hopledger.sources.warehouse import (
    Warehouse,
    exclude_ingested_rows,
    append_history,
    to_quarantine_records,
)
from hopledger.streaming import relevance
from hopledger.streaming.ingest import Ingest, ingested
from hopledger.streaming.newest_rows import LatestRowIndex
from hopledger.streaming.runner import POLL_INTERVAL


class GossipIngest(Ingest):
    """Stores relevant gossip entries that change the values for their ``key``, regardless of file arrival order.

    The job also consumes the channel feed, because relevance depends on the open/close events of an entry's
    ``subject``. All such events and all entries are retained. When either arrives late, the stored rows that
    follow it are retracted, and the entries of the affected keys are reprocessed from that point on. An in-order
    batch does not scan earlier time partitions of any table.
    """

    feed = "graph_feed"
    key: Sequence[str]
    subject: str
    compared: Sequence[str]
    unused_lists: Sequence[str]

    def __init__(
        self,
        warehouse: Warehouse,
        source: DataFolder,
        channel_history: DataFrame | None = None,
    ):
        """``channel_history`` overrides the warehouse's channel events when the job runs standalone."""
        super().__init__(warehouse)
        self._own = get_own_nodes(source.read("node_snapshot"))
        self._channel_history = channel_history
        self._heard = warehouse.heard(self.name)
        state_path = f"{warehouse.path}/state/{self.name}"
        self._signals = Table(
            warehouse.spark,
            f"{state_path}/signals",
            relevance.OPEN_CLOSE_SCHEMA,
            sort_key=[self.subject],
        )
        self._newest = LatestRowIndex(self.table, f"{state_path}/newest", self.key)

    @abstractmethod
    def entries(self, batch: DataFrame) -> DataFrame:
        """Return the valid entries in a batch."""

    @abstractmethod
    def relevant(self, entries: DataFrame, entry_count: int) -> DataFrame:
        """Filter to the relevant entries, based on all open/close events of their subjects."""

    @abstractmethod
    def keep_set_current(self, new_events: DataFrame, label: str) -> None:
        """Apply a batch's open/close events to the warehouse's subject table, if a startup import created it."""

    def followed(self, open_close_events: DataFrame) -> DataFrame:
        """Return the tracked subjects, the only ones that can have relevant entries."""
        return open_close_events.select(self.subject)

    def comparable(self, stored_rows: DataFrame) -> DataFrame:
        """Normalize stored rows for comparison with incoming entries."""
        return stored_rows

    def set_aside_defects(self, batch: DataFrame, label: str) -> None:
        """Quarantine the malformed entries in a batch."""

    def start(
        self, source: DataFolder, interval: str | None = POLL_INTERVAL
    ) -> StreamingQuery:
        history = (
            self.warehouse.channel_event.read()
            if self._channel_history is None
            else self._channel_history
        )
        stored_events = relevance.get_stored_open_close_events(
            exclude_ingested_rows(history)
        )
        live_events = self._signals.read().where("feed_seq IS NOT NULL")
        self._own, _ = run_concurrently(
            source.spark,
            lambda: cut_lineage(self._own),
            # A sorted write scans its input twice, so materialize the events to avoid rescanning the much larger history.
            lambda: self._signals.replace(
                cut_lineage(stored_events.union(live_events))
            ),
        )
        return super().start(source, interval)

    def read_stream(self, source: DataFolder) -> DataFrame:
        gossip = source.stream(self.feed).drop(*self.unused_lists)
        return gossip.unionByName(
            source.stream("channel_feed"), allowMissingColumns=True
        )

    def store(self, batch: DataFrame, label: str) -> None:
        # Run this step first to populate the batch cache. Concurrent steps would each re-read the feeds.
        self._signals.append(relevance.get_live_open_close_events(batch), label)
        new_events = self._signals.added_by(label)
        min_event_ts, *_ = run_concurrently(
            batch.sparkSession,
            lambda: coalesce_if_small(new_events)
            .agg(F.min("ts").cast("string"))
            .first()[0],
            lambda: self._heard.append(
                self._heard.padded(ingested(self.entries(batch))), label
            ),
            lambda: self.set_aside_defects(batch, label),
            self._newest.catch_up,
        )
        received_entries = self._heard.added_by(label)
        tracked_subjects = self.followed(
            self._signals.read_matching(received_entries.select(self.subject))
        )
        new_entries, new_count = checkpoint_and_count(
            filter_by_ids(received_entries, self.subject, tracked_subjects)
        )
        affected_entries = new_entries
        if min_event_ts:
            self.keep_set_current(new_events, label)
            min_ts_by_subject = allow_skew_join(
                new_events.groupBy(self.subject).agg(F.min("ts").alias("since"))
            )
            # Every subject with a new event is tracked, so these entries need no further subject filter.
            prior_entries = self._heard.read(
                start=_timestamp_literal(min_event_ts), skip=label
            ).join(min_ts_by_subject, self.subject)
            affected_entries = new_entries.unionByName(
                prior_entries.where("ts >= since").drop("since")
            )
        start_positions = (
            force_skew_join(affected_entries)
            .groupBy(*self.key)
            .agg(F.min(_feed_position()).alias("start"))
        )
        start_positions, key_count, min_ts = store_with_metrics(
            start_positions, F.count("*"), F.min("start.ts").cast("string")
        )
        if key_count:
            self._judge_from(
                coalesce_if_small(start_positions, key_count),
                _timestamp_literal(min_ts),
                new_entries,
                new_count,
                label,
            )

    def _judge_from(
        self,
        start_positions: DataFrame,
        min_ts: Column,
        new_entries: DataFrame,
        new_count: int,
        label: str,
    ) -> None:
        """Recompute each key's changes from its ``start`` position onward and replace the stored rows in that range.

        ``new_entries`` holds the current batch's entries, so only those of earlier batches are looked up. After a
        compaction, a retry also reads back its own entries. This is safe, as a duplicate does not count as a change.
        """
        key_columns = list(self.key)
        is_from_feed = F.col("feed_seq").isNotNull()
        needs_reprocessing = is_from_feed & (_feed_position() >= F.col("start"))

        def read_affected_rows(table: Table) -> DataFrame:
            return (
                table.read(start=min_ts, skip=label)
                .join(start_positions, key_columns)
                .where(needs_reprocessing)
                .drop("start")
            )

        def get_relevant_entries() -> tuple[DataFrame, int]:
            prior_entries, prior_count = checkpoint_and_count(
                read_affected_rows(self._heard)
            )
            candidates = new_entries.where(
                is_from_feed & (F.col("ts") >= min_ts)
            ).unionByName(prior_entries)
            total_count = new_count + prior_count
            return (
                self.relevant(coalesce_if_small(candidates, total_count), total_count),
                total_count,
            )

        (entries, candidate_count), (stale_rows, stale_count), stored_rows = (
            run_concurrently(
                start_positions.sparkSession,
                get_relevant_entries,
                lambda: checkpoint_and_count(read_affected_rows(self.table)),
                lambda: self._newest.lookup(start_positions.select(*key_columns)),
            )
        )
        if stale_count:
            stored_rows = stored_rows.unionByName(
                self.table.read_matching(stale_rows.select(*key_columns))
            )
        baseline = _get_effective_values(
            force_skew_join(stored_rows.join(start_positions, key_columns)).where(
                ~needs_reprocessing
            ),
            key_columns,
            self.compared,
        )
        changes = detect_changes(
            entries, self.comparable(baseline), key_columns, FEED_ORDER, self.compared
        )
        retracted_rows = stale_rows if stale_count else None
        append_history(
            self.table,
            coalesce_if_small(changes, candidate_count),
            FEED_ORDER,
            label,
            retracted_rows,
        )


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _feed_position() -> Column:
    return F.struct(*FEED_ORDER)


def _get_effective_values(
    stored_rows: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the stored values to compare each key's next gossip entry against.

    Feed rows take precedence over the older history regardless of its timestamps, unless a restart has since
    imported a newer snapshot.
    """
    row = F.struct(*HISTORY_ORDER, *value_columns)
    is_from_feed = F.col("feed_seq").isNotNull()
    latest = stored_rows.groupBy(*key_columns).agg(
        F.max(F.when(is_from_feed, row)).alias("heard"),
        F.max(F.when(~is_from_feed, row)).alias("other"),
    )
    effective_row = F.expr(
        "if(heard IS NULL OR other.seq > heard.seq AND other.ts >= heard.ts, other, heard)"
    )
    return latest.select(*key_columns, effective_row.alias("chosen")).select(
        *key_columns, "chosen.*"
    )


class NodeIngest(GossipIngest):
    """Stores announcements that change the alias, color, addresses or features of our nodes and peers."""

    name = "node_event"
    key, subject, compared = ("pub_key",), "pub_key", ANNOUNCEMENT_COLUMNS
    unused_lists = ("channel_updates", "closed_chans")

    def entries(self, batch: DataFrame) -> DataFrame:
        return messages.node_updates(batch)

    def relevant(self, entries: DataFrame, entry_count: int) -> DataFrame:
        return relevance.filter_by_tracked_nodes(
            entries, self._own, self._signals.read_matching(entries.select("pub_key"))
        )

    def keep_set_current(self, new_events: DataFrame, label: str) -> None:
        if self.warehouse.known_peers.exists():
            open_events = new_events.where(
                (F.col("event_type") == OPEN) & (F.col("pub_key") != "")
            )
            self.warehouse.known_peers.upsert(
                open_events.select("pub_key").distinct(), label
            )

    def followed(self, open_close_events: DataFrame) -> DataFrame:
        return open_close_events.select("pub_key").union(self._own)

    def comparable(self, stored_rows: DataFrame) -> DataFrame:
        return with_canonical_announcement(stored_rows)


class PolicyIngest(GossipIngest):
    """Stores the updates that change a fee policy on one of our open channels."""

    name = "routing_policy"
    key, subject, compared = POLICY_KEY, "chan_point", POLICY_SETTINGS
    unused_lists = ("node_updates", "closed_chans")

    def entries(self, batch: DataFrame) -> DataFrame:
        return relevance.get_valid_policy_updates(batch)

    def relevant(self, entries: DataFrame, entry_count: int) -> DataFrame:
        open_close_events, event_count = checkpoint_and_count(
            self._signals.read_matching(entries.select("chan_point"))
        )
        return relevance.filter_by_open_channels(
            entries.drop("outbound"),
            self._own,
            open_close_events,
            entry_count + event_count,
        )

    def keep_set_current(self, new_events: DataFrame, label: str) -> None:
        channels = self.warehouse.open_channels
        chan_points = new_events.select("chan_point").where("chan_point <> ''")
        if channels.exists():
            latest_events = get_latest_per_key(
                self._signals.read_matching(chan_points),
                ["chan_point"],
                relevance.OPEN_CLOSE_ORDER,
            )
            channels.swap(
                channels.lookup(chan_points),
                latest_events.where(F.col("event_type") == OPEN),
                label,
            )

    def set_aside_defects(self, batch: DataFrame, label: str) -> None:
        invalid_updates = messages.parse_policy_updates(batch).where(
            F.col("defect").isNotNull()
        )
        self.quarantine.append(
            to_quarantine_records(
                invalid_updates.select(*FEED_ORDER, "entry", "defect"), F.col("defect")
            ),
            label,
        )
