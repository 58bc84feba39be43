"""Commit log that tracks a table's active folders and completed labelled writes.

Each commit folder stores a full snapshot of the log, so the log is published atomically with the data
and does not depend on superseded folders. A pointer file in the table root identifies the latest commit,
which avoids listing the table's entire history.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from hopledger.sources.files import Folder

_RECORD, _NEWEST = "_record.json", "_newest.json"


def numbered(series: str, number: int) -> str:
    """Build the label for a write in a series that commits in numeric order, such as micro-batches."""
    return f"{series}~{number}"


def _parse_label(label: str) -> tuple[str, int]:
    series, _, number = label.partition("~")
    return series, int(number or -1)


@dataclass(frozen=True)
class Commit:
    """A completed write with its schema ``version``, covering all writes from ``since`` through ``number``."""

    number: int
    since: int
    version: int
    label: str

    @classmethod
    def named(cls, folder: str) -> Commit:
        """Parse a commit from its folder name."""
        number, since, version, label = folder.removeprefix("commit=").split("-", 3)
        return cls(int(number), int(since), int(version.removeprefix("v")), label)

    @property
    def is_append(self) -> bool:
        """Whether the commit only appends data, without merging or replacing earlier commits."""
        return self.since == self.number

    @property
    def folder(self) -> str:
        """The name of the commit's folder."""
        return f"commit={self.number:09d}-{self.since:09d}-v{self.version}-{self.label}"


@dataclass(frozen=True)
class CommitLog:
    """A table's ``current`` commits, oldest first, and the ``last`` commit of each label series."""

    current: tuple[Commit, ...] = ()
    last: tuple[Commit, ...] = ()

    @classmethod
    def of(cls, table_dir: Folder) -> CommitLog:
        """Load the latest commit log. Fall back to listing folders only if the pointer file is missing or corrupt."""
        try:
            candidates = json.loads(table_dir.read_text(_NEWEST) or "")
        except json.JSONDecodeError:
            candidates = table_dir.names("commit=*")[-1:]
        for folder in candidates:
            if text := table_dir.read_text(f"{folder}/{_RECORD}"):
                return cls(
                    *(tuple(map(Commit.named, folders)) for folders in json.loads(text))
                )
        commit_log = cls()
        for folder in table_dir.names("commit=*") if candidates else ():
            commit_log = commit_log.after(Commit.named(folder))
        return commit_log

    def after(self, commit: Commit) -> CommitLog:
        """Return a new log with ``commit`` applied."""
        current = (earlier for earlier in self.current if earlier.number < commit.since)
        last = (
            earlier
            for earlier in self.last
            if _parse_label(earlier.label)[0] != _parse_label(commit.label)[0]
        )
        return CommitLog((*current, commit), (*last, commit))

    def has(self, label: str) -> bool:
        """Return whether a write with this label, or a later one in its series, has been committed."""
        series, number = _parse_label(label)
        latest_by_series = dict(_parse_label(commit.label) for commit in self.last)
        return series in latest_by_series and latest_by_series[series] >= number

    def still_needed(self) -> set[Commit]:
        """Return the commits to retain: current ones and each series' last append, which a batch retry may reread."""
        return {
            *self.current,
            *(
                last
                for last in self.last
                if last.is_append and _parse_label(last.label)[1] >= 0
            ),
        }

    def publish(self, table_dir: Folder, staging_dir: str, commit: Commit) -> None:
        """Commit a staged folder. The pointer file is written first and lists the previous commit as a fallback."""
        commit_log = self.after(commit)
        folders = [
            [entry.folder for entry in commits]
            for commits in (commit_log.current, commit_log.last)
        ]
        table_dir.write_text(f"{staging_dir}/{_RECORD}", json.dumps(folders))
        table_dir.write_text(
            _NEWEST,
            json.dumps([entry.folder for entry in (commit, *self.current[-1:])]),
        )
        table_dir.rename(staging_dir, commit.folder)
