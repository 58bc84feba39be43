"""Starting, draining and supervising streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hopledger.session import cached
from hopledger.sources import json_lines
from hopledger.sources.commits import numbered
from hopledger.sources.data_folder import DataFolder
from hopledger.sources.warehouse import quarantine_table

POLL_INTERVAL = "10 seconds"

_STATUS_POLL_SECONDS = 0.1


class StreamJob(ABC):
    """Base class for jobs that consume one ``feed`` and store their tables and checkpoint under ``path``.

    State is persisted in those tables rather than in the state store, because messages may arrive arbitrarily late.
    Corrupt records from a JSON feed are written to a quarantine table under the same path.
    """

    feed: str
    name: str
    # Whether a micro-batch is read often enough to be worth caching.
    rereads_batches = True

    def __init__(self, path: str):
        self.path = path

    def prepare(self, raw_batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch's valid records to the data that ``apply`` needs, before caching."""
        return raw_batch

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch. A batch retried after a failure has the same ``label``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(
        self, source: DataFolder, interval: str | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start polling the feed every ``interval``. If ``None``, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.read_stream(source)
            .writeStream.foreachBatch(self._apply_batch)
            .option("checkpointLocation", f"{self.path}/checkpoints/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def drain(self, source: DataFolder) -> None:
        """Process all available data and return, propagating any feed or job error."""
        run_streams_concurrently([self], source, interval=None)

    def read_stream(self, source: DataFolder) -> DataFrame:
        """Return the job's input as a streaming DataFrame."""
        return source.stream(self.feed)

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Batch ids restart at 0 with a new checkpoint, so include the query id to keep labels unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = numbered(f"batch-{query_id}", batch_id)
        if json_lines.CORRUPT_RECORD_COLUMN in batch.columns:
            quarantine_table(batch.sparkSession, self.path, self.name).append(
                json_lines.get_corrupt_records(batch), f"torn-{label}"
            )
        prepared = self.prepare(json_lines.filter_valid_records(batch))
        with cached(prepared) if self.rereads_batches else nullcontext():
            self.apply(prepared, label)


def run_streams_concurrently(
    jobs: Iterable[StreamJob], source: DataFolder, interval: str | None = POLL_INTERVAL
) -> None:
    """Run jobs concurrently until all terminate. On the first failure, stop the other jobs and raise the error."""
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job.start(source, interval))
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_STATUS_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
