"""Fault injection helpers that simulate a job crash after a given number of writes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from hopledger.sources.files import Folder

CRASH_MESSAGE = "simulated crash"

_writes_left: dict[Path, int] = {}
_lock = threading.Lock()


@contextmanager
def crashes_enabled() -> Iterator[None]:
    """Patch ``Folder.rename`` so that table writes respect the limits set by ``crashing_after``."""
    original_rename = Folder.rename

    def rename_or_crash(folder: Folder, name: str, new_name: str) -> None:
        with _lock:
            root = next(
                (
                    parent
                    for parent in Path(folder.path).parents
                    if parent in _writes_left
                ),
                None,
            )
            if root is None:
                original_rename(folder, name, new_name)
                return
            if _writes_left[root] > 0:
                original_rename(folder, name, new_name)
                _writes_left[root] -= 1
            if _writes_left[root] == 0:
                raise OSError(CRASH_MESSAGE)

    with patch.object(Folder, "rename", rename_or_crash):
        yield


@contextmanager
def crashing_after(writes: int, under: Path) -> Iterator[None]:
    """Allow ``writes`` commits to the tables in the ``under`` directory, then fail immediately."""
    _writes_left[under] = writes
    try:
        yield
    finally:
        del _writes_left[under]


def run_with_injected_crashes(
    job: Callable[[], object], writes_per_run: int, under: Path
) -> int:
    """Retry ``job`` after each simulated crash until it succeeds, and return the number of crashes."""
    for crash_count in range(12):
        try:
            with crashing_after(writes_per_run, under):
                job()
            return crash_count
        except (OSError, StreamingQueryException) as error:
            if CRASH_MESSAGE not in str(error):
                raise
    raise AssertionError("the job makes no progress between crashes")
