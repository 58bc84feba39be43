"""An index of the latest rows in a history table, so micro-batches can avoid scanning the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.operators.picks import get_latest_per_key
from hopledger.sources.commits import numbered
from hopledger.sources.keyed_table import KeyedTable
from hopledger.sources.table import Table


class LatestRowIndex:
    """Indexes the latest feed row and the latest non-feed row for each ``key`` in ``history``.

    The index is stored in a table under ``path`` and syncs with the history's commits from any writer.
    """

    def __init__(self, history: Table, path: str, key: Sequence[str]):
        self._history, self._key = history, list(key)
        self._rows = KeyedTable(
            history.spark,
            path,
            f"{history.schema}, from_feed boolean",
            [*key, "from_feed"],
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows for ``keys`` as of the last ``catch_up``, in the history table's schema."""
        return self._rows.lookup(keys).select(*self._history.columns)

    def catch_up(self) -> None:
        """Apply new history commits to the index. Older commits are read only if rows were retracted."""
        commits = self._history.commits()
        pending_commits = [
            commit
            for commit in commits
            if not self._rows.has(numbered("through", commit.number))
        ]
        if not pending_commits:
            return
        label = numbered("through", pending_commits[-1].number)
        if pending_commits == commits:
            self._rows.replace(self._newest(self._history.read()), label)
            return
        added = self._history.added_in(pending_commits)
        retracted = self._history.withdrawn_in(pending_commits)
        affected_keys = (
            added if retracted is None else added.unionByName(retracted)
        ).select(*self._key)
        existing = self._rows.lookup(affected_keys)
        if retracted is None:
            self._rows.swap(
                existing,
                self._newest(existing.drop("from_feed").unionByName(added)),
                label,
            )
        else:
            self._rows.swap(
                existing,
                self._newest(self._history.read_matching(affected_keys)),
                label,
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df.withColumn("from_feed", F.col("feed_seq").isNotNull()), self._rows.key
        )
