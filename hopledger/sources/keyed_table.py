"""Current-state tables with upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.times import Instant
from hopledger.operators.picks import get_latest_per_key
from hopledger.session import cached
from hopledger.sources.table import Table


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Writes append only the changed rows as a new revision, and reads return the latest revision per
    key. Superseded revisions are dropped when commits are merged, and a full compaction is triggered
    only when most rows are deltas. If set, ``time_column`` must be part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time_column: str | None = None,
    ):
        self.key = list(key)
        schema = f"{schema}, _revision int, _deleted boolean"
        self.revisions = Table(
            spark, path, schema, time_column, condense=self._latest, sort_key=self.key
        )

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return self.revisions.exists()

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.revisions.has(label)

    def read(self) -> DataFrame:
        """Read all current rows. The base commit is usually by far the largest, so it is anti-joined, not grouped."""
        commits = self.revisions.commits()
        base = self.revisions.added_in(commits[:1])
        deltas = self.revisions.added_in(commits[1:])
        unchanged = base.join(
            deltas.select(*self.key).distinct(), self.key, "left_anti"
        )
        return _drop_tombstones(self._latest(deltas).unionByName(unchanged))

    def lookup(self, keys: DataFrame, start: Instant | None = None) -> DataFrame:
        """Return current rows from ``start`` onward that match ``keys``, a DataFrame of some or all key columns."""
        matched = self.revisions.read_matching(keys, start)
        return _drop_tombstones(
            self._latest(matched) if len(self.revisions.commits()) > 1 else matched
        )

    def upserted_by(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the write with this label."""
        return _drop_tombstones(self.revisions.added_by(label))

    def initialize(self, df: DataFrame) -> None:
        """Seed the table with ``df`` unless the table already exists."""
        if not self.exists():
            self.replace(df)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, filling missing columns with nulls. Idempotent per label."""
        base = df.withColumns({"_revision": F.lit(0), "_deleted": F.lit(False)})
        self.revisions.replace(self.revisions.padded(base), label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or update the rows of ``df`` by key. Idempotent per label."""
        self._revise(df.withColumn("_deleted", F.lit(False)), label)

    def add(self, increments: DataFrame, label: str) -> None:
        """Increment the values stored for each key, deleting rows that become all zeros. Idempotent per label."""
        value_cols = [name for name in increments.columns if name not in self.key]
        with cached(increments):
            existing = self.lookup(increments.select(*self.key))
            sum_exprs = (
                F.sum(name).cast(existing.schema[name].dataType).alias(name)
                for name in value_cols
            )
            totals = existing.unionByName(increments).groupBy(*self.key).agg(*sum_exprs)
            self._revise(
                totals.withColumn(
                    "_deleted", F.forall(F.array(*value_cols), lambda n: n == 0)
                ),
                label,
            )

    def swap(self, old_df: DataFrame, new_df: DataFrame, label: str) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``. Idempotent per label.

        Keys present only in ``old_df`` are deleted, and unchanged rows are not rewritten.
        """
        columns = old_df.columns
        before, after = F.col("_before"), F.col("_after")
        joined = old_df.select(*self.key, F.struct(*columns).alias("_before")).join(
            new_df.select(*self.key, F.struct(*columns).alias("_after")),
            self.key,
            "full",
        )
        diff = joined.where(~before.eqNullSafe(after))
        changes = diff.select(
            F.coalesce(after, before).alias("row"), after.isNull().alias("_deleted")
        )
        self._revise(changes.select("row.*", "_deleted"), label)

    def compact(self) -> None:
        """Rewrite the table with only its current rows, discarding tombstones."""
        if self.exists():
            self.replace(self.read())

    def _latest(self, revisions: DataFrame) -> DataFrame:
        return get_latest_per_key(revisions, self.key, ["_revision"])

    def _is_mostly_changes(self) -> bool:
        is_change = (F.col("_revision") > self.revisions.commits()[0].number) | F.col(
            "_deleted"
        )
        return (
            self.revisions.read()
            .agg(2 * F.count_if(is_change) > F.count("*"))
            .first()[0]
        )

    def _revise(self, changes: DataFrame, label: str) -> None:
        if self.has(label):
            return
        if self.revisions.merge_small_commits() and self._is_mostly_changes():
            self.compact()
        self.revisions.append(
            changes.withColumn("_revision", F.lit(self.revisions.next_number())), label
        )


def _drop_tombstones(revisions: DataFrame) -> DataFrame:
    return revisions.where(~F.col("_deleted")).drop("_revision", "_deleted")
