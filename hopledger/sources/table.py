"""Time-partitioned Parquet tables with atomic, idempotent writes.

Spark writes each change to a hidden staging folder, which is then renamed into place::

    <table>/commit=000000007-000000007-v3-<label>/period=2024-07-01/part-....parquet

A write whose label is already committed is a no-op, so micro-batches are safe to retry. Files are
never deleted: a commit that replaces or merges earlier commits records that in its name, and readers
skip the superseded ones. A table supports one writer at a time, and its file system must rename
folders atomically.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopledger.functions.amounts import sum_or_zero, to_decimal
from hopledger.functions.columns import ColumnOrName
from hopledger.functions.times import Instant, to_utc_date, instant, in_time_range
from hopledger.operators.selection import build_pushdown_filter, prepare_join_keys
from hopledger.operators.small import coalesce_if_small, is_small
from hopledger.operators.time_spans import in_spans, compute_time_spans
from hopledger.sources.commits import Commit, CommitLog, numbered
from hopledger.sources.files import Folder

# Tiered compaction fan-in: this many commits of one tier are merged into a single commit of the next.
MERGE_WIDTH = 16

_DELETED_ROWS_PATH = "_withdrawn/rows"


def compute_content_label(prefix: str, *dfs: DataFrame) -> str:
    """Build a deterministic label from a hash of the input rows, so the same data is loaded only once."""
    hashes = reduce(
        DataFrame.union, (df.select(F.xxhash64("*").alias("hash")) for df in dfs)
    )
    return f"{prefix}-{hashes.agg(sum_or_zero(to_decimal('hash'))).first()[0]}"


@dataclass(frozen=True)
class Table:
    """A table at ``path``, partitioned by the week or month (``grain``) of ``time_column`` if it has one.

    ``row_id`` names a column that identifies a row; it is required only for deletes. ``condense``
    may drop obsolete rows when commits are merged. A table without a time column is sorted by
    ``sort_key``, so that a lookup of a few keys skips most of its Parquet pages.
    """

    spark: SparkSession
    path: str
    schema: str
    time_column: str | None = None
    grain: str = "month"
    row_id: str | None = None
    version: int = 1
    condense: Callable[[DataFrame], DataFrame] | None = None
    sort_key: Sequence[str] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the table schema."""
        return StructType.fromDDL(self.schema).names

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        return list(self._record().current)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def next_number(self) -> int:
        """Return the next commit number."""
        return max((commit.number for commit in self.commits()), default=0) + 1

    def new_label(self, prefix: str) -> str:
        """Generate a label that no earlier commit to this table has used."""
        return numbered(prefix, self.next_number())

    def stored_version(self) -> int:
        """Return the schema version of the stored rows."""
        return next(
            (commit.version for commit in reversed(self.commits())), self.version
        )

    def has(self, label: str) -> bool:
        """Return whether ``label`` has been committed, even if its folder has since been removed."""
        return self._record().has(label)

    def superseded(self) -> list[str]:
        """List the folders no longer needed by readers or retries, for the operator's own retention policy."""
        folders = self._folder.names("commit=*")
        required_commits = self._record().still_needed()
        return [
            f"{self.path}/{folder}"
            for folder in folders
            if Commit.named(folder) not in required_commits
        ]

    def period_of(self, timestamp: ColumnOrName) -> Column:
        """Return the start date of the partition containing ``timestamp``."""
        return F.trunc(to_utc_date(timestamp), self.grain)

    def read(
        self,
        start: Instant | None = None,
        end: Instant | None = None,
        skip: str | None = None,
    ) -> DataFrame:
        """Read the rows from ``start`` through ``end``, pruning partitions outside that range.

        The commit labelled ``skip`` is excluded, but its rows are still returned once it has been merged with others.
        """
        first, last = (
            None if bound is None else self.period_of(instant(bound))
            for bound in (start, end)
        )
        return self._read(
            in_time_range("period", first, last),
            in_time_range(self.time_column, start, end),
            skip=skip,
        )

    def read_with_periods(self) -> DataFrame:
        """Read all rows with their partition's start date as ``period``. Filtering on it prunes partitions."""
        return self._read(F.lit(True), F.lit(True), "period")

    def read_near(self, df: DataFrame, margin: timedelta = timedelta()) -> DataFrame:
        """Read a superset of the stored rows within ``margin`` of any timestamp in ``df``.

        This keeps the cost of a batch independent of the size of the history: only the partitions that
        the batch touches are scanned, and within them only the row groups around its timestamps.
        """
        spans = (
            compute_time_spans(df, self.time_column, margin) if self.exists() else []
        )
        partition_filters = (
            f"period BETWEEN trunc(DATE '{start.date()}', '{self.grain}') AND DATE '{end.date()}'"
            for start, end in spans
        )
        return self._read(
            F.expr(" OR ".join(partition_filters) or "false"),
            in_spans(self.time_column, spans),
        )

    def read_matching(self, keys: DataFrame, start: Instant | None = None) -> DataFrame:
        """Read the rows from ``start`` onward, semi-joined to ``keys`` on all of its columns.

        If ``keys`` has the time column, it is used for partition pruning. Otherwise, a small key set is pushed down.
        """
        if not self.exists():
            return self.empty()
        if self.time_column in keys.columns:
            df = self.read_near(keys).where(
                in_time_range(self.time_column, start, None)
            )
        else:
            df = self.read(start)
            df = df if is_small(df) else df.where(build_pushdown_filter(keys))
        return df.join(prepare_join_keys(keys), keys.columns, "left_semi").select(
            *self.columns
        )

    def read_newest_period(self) -> DataFrame:
        """Read the latest non-empty partition."""
        periods = sorted(
            period for commit in self.commits() for period in self._periods(commit)
        )
        return self._read(F.col("period").isin(periods[-1:]), F.lit(True))

    def added_in(self, commits: list[Commit]) -> DataFrame:
        """Return the rows inserted by ``commits``, including any that were deleted later."""
        return self._scan(commits).drop("period")

    def withdrawn_in(self, commits: list[Commit]) -> DataFrame | None:
        """Return the rows deleted by ``commits``, or ``None`` if there are none."""
        folders = [
            f"{commit.folder}/{_DELETED_ROWS_PATH}" for commit in commits if self.row_id
        ]
        paths = [
            f"{self.path}/{folder}" for folder in folders if self._folder.has(folder)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else None

    def added_last(self) -> DataFrame:
        """Return the rows inserted by the latest commit that wrote to a time partition."""
        latest_commit = next(
            (commit for commit in reversed(self.commits()) if self._periods(commit)),
            None,
        )
        return self.added_in([latest_commit] if latest_commit else [])

    def added_by(self, label: str) -> DataFrame:
        """Return the rows inserted by the commit with this label."""
        return self.added_in(self._labelled(label))

    def changes_by(self, label: str) -> DataFrame:
        """Return the rows inserted (``sign`` 1) and deleted (``sign`` -1) by the commit with this label."""
        inserted = self.added_by(label).withColumn("sign", F.lit(1))
        deleted = self.withdrawn_in(self._labelled(label))
        return (
            inserted
            if deleted is None
            else inserted.unionByName(deleted.withColumn("sign", F.lit(-1)))
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table schema."""
        return self.spark.sql(
            f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{self.schema}>) AS blank) WHERE false"
        )

    def padded(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from ``df`` as nulls."""
        return self.empty().unionByName(df, allowMissingColumns=True)

    def append(
        self,
        df: DataFrame,
        label: str,
        withdraw: DataFrame | None = None,
        is_sorted: bool = False,
    ) -> None:
        """Atomically append ``df`` and soft-delete the stored rows in ``withdraw``. Idempotent per label.

        Set ``is_sorted`` to skip the shuffle if ``df`` was just sorted roughly by time and so is well distributed.
        """
        if not self.has(label):
            self.merge_small_commits()
            self._publish(df, label, withdraw, is_sorted=is_sorted)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``. Idempotent per label; the old rows stay readable until the commit."""
        if not (label and self.has(label)):
            self._publish(df, label or self.new_label("all"), since=0)

    def merge_small_commits(self) -> bool:
        """Merge commits to keep their count logarithmic in the number of appends. Return whether any were merged."""
        recent = [
            commit for commit in self._readable_commits()[-MERGE_WIDTH:] if commit.since
        ]
        if (
            len(recent) < MERGE_WIDTH
            or len({commit.number - commit.since for commit in recent}) > 1
        ):
            return False
        df = self.added_in(recent)
        df = self.condense(df) if self.condense else df
        self._publish(
            df,
            self.new_label("merged"),
            self.withdrawn_in(recent),
            since=recent[0].since,
        )
        self.merge_small_commits()
        return True

    def compact(self) -> None:
        """Rewrite the whole table as one commit, dropping soft-deleted rows."""
        if len(self.commits()) > 1:
            self.replace(self.read())

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _record(self) -> CommitLog:
        return CommitLog.of(self._folder)

    def _labelled(self, label: str) -> list[Commit]:
        commit_log = self._record()
        return [
            commit
            for commit in {*commit_log.current, *commit_log.last}
            if commit.label == label
        ]

    def _readable_commits(self) -> list[Commit]:
        commits = self.commits()
        if commits and commits[-1].version != self.version:
            raise ValueError(
                f"{self.path} must first be migrated from version {commits[-1].version} to {self.version}"
            )
        return commits

    def _periods(self, commit: Commit) -> list[str]:
        return [
            folder.removeprefix("period=")
            for folder in self._folder.names(f"{commit.folder}/period=*")
        ]

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return self.empty().withColumn("period", F.lit(None).cast("date"))
        reader = self.spark.read.schema(
            f"{self.schema}, commit string, period date"
        ).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{commit.folder}" for commit in commits)
        ).drop("commit")

    def _read(
        self,
        period_filter: Column,
        time_filter: Column,
        *extra_cols: str,
        skip: str | None = None,
    ) -> DataFrame:
        commits = [
            commit for commit in self._readable_commits() if commit.label != skip
        ]
        df = self._scan(commits).where(period_filter & time_filter)
        deleted = self.withdrawn_in(commits)
        if deleted is not None:
            # Rows with a null id cannot be deleted, and would skew the join by all landing in one task.
            has_id = F.col(self.row_id).isNotNull()
            active_rows = df.where(has_id).join(
                deleted.where(time_filter), self.row_id, "left_anti"
            )
            df = df.where(~has_id).unionByName(active_rows)
        return df.select(*self.columns, *extra_cols)

    def _publish(
        self,
        df: DataFrame,
        label: str,
        withdraw: DataFrame | None = None,
        since: int | None = None,
        is_sorted: bool = False,
    ) -> None:
        staging_folder = f"_staged-{uuid.uuid4().hex}"
        df = df.select(*self.columns)
        if self.time_column:
            # Rebalancing coalesces small partitions and splits large ones; sorting lets time filters skip row groups.
            df = df.withColumn("period", self.period_of(self.time_column))
            df = df if is_sorted else df.hint("rebalance", "period")
            df = df.sortWithinPartitions("period", self.time_column)
        elif self.sort_key and since is None:
            # Appends are compacted soon, so only merges and overwrites are worth a global sort.
            df = df.sortWithinPartitions(*self.sort_key)
        elif self.sort_key:
            df = coalesce_if_small(df).orderBy(*self.sort_key)
        df.write.parquet(
            f"{self.path}/{staging_folder}",
            partitionBy="period" if self.time_column else None,
        )
        if withdraw is not None and not withdraw.isEmpty():
            withdraw.select(*self.columns).write.parquet(
                f"{self.path}/{staging_folder}/{_DELETED_ROWS_PATH}"
            )
        number = self.next_number()
        commit = Commit(number, number if since is None else since, self.version, label)
        self._record().publish(self._folder, staging_folder, commit)


def find_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the superseded folders of all tables at or below ``path``, skipping streaming checkpoints."""
    table = Table(spark, path, schema="")
    folder = Folder(spark, path)
    if table.exists():
        return table.superseded()
    subfolders = (
        name
        for name in folder.names("*")
        if name != "checkpoints" and not folder.is_file(name)
    )
    return [
        superseded
        for name in subfolders
        for superseded in find_superseded_folders(spark, f"{path}/{name}")
    ]
