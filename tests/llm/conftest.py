"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus(sample_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of empty corpus tables with the same schemas as the sample data."""
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "pages", "benchmark", "labels", "conversations"):
        pq.write_table(
            pq.read_schema(f"{sample_data}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
