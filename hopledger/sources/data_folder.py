"""Batch and streaming readers for a node's data folder."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hopledger.functions.times import Instant, in_time_range
from hopledger.operators.time_spans import in_spans, compute_time_spans
from hopledger.schemas import FEED_SCHEMAS, SCHEMAS, SNAPSHOT_SCHEMAS, STORED_SCHEMAS
from hopledger.sources import json_lines
from hopledger.sources.files import Folder
from hopledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Cap the micro-batch size when processing a backlog to limit the work lost on failure.
MAX_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class DataFolder:
    """Reader for stored tables, snapshots and feeds, each a file or folder named ``<name>.parquet``.

    A feed or snapshot may instead be landed as JSON Lines in ``<name>.json``. Once the collector has
    written to the ``warehouse`` subfolder, stored tables are read from there. ``files_per_batch``
    limits the feed files per micro-batch; if unset, batches are capped at ``MAX_BATCH_BYTES``.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    @cached_property
    def warehouse(self) -> Warehouse:
        """The default warehouse for the collector's tables."""
        return Warehouse(self.spark, f"{self.path}/warehouse")

    def has(self, name: str, extension: str = "parquet") -> bool:
        """Return whether the dataset ``name`` exists in the given format."""
        return self._folder.has(f"{name}.{extension}")

    def offers(self, name: str) -> bool:
        """Return whether the dataset ``name`` is available to ``read``."""
        return self.has(name) or (
            self._is_collected(name)
            if name in STORED_SCHEMAS
            else self.has(name, "json")
        )

    def read(
        self, name: str, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Read a table, snapshot or feed with its declared schema. The time range applies to stored tables.

        Corrupt records in a JSON feed are dropped, and their count is logged as a warning.
        """
        if name in FEED_SCHEMAS:
            df = self.read_feed(name)
            if json_lines.CORRUPT_RECORD_COLUMN in df.columns and (
                corrupt_count := json_lines.get_corrupt_records(df).count()
            ):
                logger.warning(
                    "%d torn lines of %s are left out; the job validate_feeds lists them",
                    corrupt_count,
                    name,
                )
            return json_lines.filter_valid_records(df)
        if name in SNAPSHOT_SCHEMAS and self.has(name, "json"):
            return json_lines.read_snapshot(
                self.spark, f"{self.path}/{name}.json", name
            )
        if self._is_collected(name):
            return self.warehouse.series()[name].read(start, end)
        return self.read_as_declared(name).where(in_time_range("ts", start, end))

    def read_near(self, name: str, reference_df: DataFrame) -> DataFrame:
        """Read a stored table, pruned to time ranges that cover every timestamp in ``reference_df``."""
        if self._is_collected(name):
            return self.warehouse.series()[name].read_near(reference_df)
        return self.read(name).where(
            in_spans("ts", compute_time_spans(reference_df, "ts"))
        )

    def read_with_periods(self, name: str) -> DataFrame:
        """Read a stored table with each row's ``period`` start date, which is used to prune warehouse tables."""
        table = self.warehouse.series()[name]
        if self._is_collected(name):
            return table.read_with_periods()
        return self.read(name).withColumn("period", table.period_of("ts"))

    def read_newest(self, name: str) -> DataFrame:
        """Read the latest period of a stored table, or the full table if it is not in the warehouse."""
        return (
            self.warehouse.series()[name].read_newest_period()
            if self._is_collected(name)
            else self.read(name)
        )

    def read_as_declared(self, name: str) -> DataFrame:
        """Read Parquet files with their declared schema, ignoring any warehouse table of the same name."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def read_as_written(self, name: str) -> DataFrame:
        """Read Parquet files, inferring and merging their schemas."""
        return self.spark.read.option("mergeSchema", True).parquet(
            f"{self.path}/{name}.parquet"
        )

    def read_feed(self, name: str) -> DataFrame:
        """Read all messages landed so far. JSON feeds include corrupt records; see ``json_lines``."""
        if self.has(name, "json"):
            return json_lines.parse_feed(
                self.spark.read.text(f"{self.path}/{name}.json"), name
            )
        return self.read_as_declared(name)

    def stream(self, name: str) -> DataFrame:
        """Read a feed like ``read_feed``, but as a stream that picks up new files."""
        if self.files_per_batch:
            reader = self.spark.readStream.option(
                "maxFilesPerTrigger", self.files_per_batch
            )
        else:
            reader = self.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        if self.has(name, "json"):
            return json_lines.parse_feed(
                reader.text(self._stream_path(f"{name}.json")), name
            )
        return reader.schema(FEED_SCHEMAS[name]).parquet(
            self._stream_path(f"{name}.parquet")
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _is_collected(self, name: str) -> bool:
        return (
            name in STORED_SCHEMAS
            and self._folder.has("warehouse")
            and self.warehouse.series()[name].exists()
        )

    def _stream_path(self, entry: str) -> str:
        # The streaming file source accepts a directory or a glob pattern, but not a plain path to a single file.
        return (
            f"{self.path}/{{{entry}}}"
            if self._folder.is_file(entry)
            else f"{self.path}/{entry}"
        )


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables from ``data_dir`` in the order given."""
    folder = DataFolder(spark, data_dir)
    return [folder.read(name) for name in names]
