"""Tests for the exact deduplication index, including hash collisions and bucket overflow."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from hopledger.llm.exact_dedup import Bucket, TextIndex, build_hash_directory
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, assert_no_python_udfs, table


def make_corpus() -> list[tuple]:
    texts = ["the hot text" if i % 3 == 0 else f"text {i % 700}" for i in range(1500)]
    texts += ["Text 1", "text 1 ", "long " * 100_000 + "a", "long " * 100_000 + "b"]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(5000, "the hot text")] * 40,
        (None, "the hot text"),
    ]


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), not rank, sha)
        for sha, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_directory_doubling_splits_only_buckets_over_capacity():
    small = Bucket(1, 0, 0)
    medium = Bucket(2, 2, 4)
    large = [Bucket(3, 6, 9), Bucket(3, 7, 18)]
    assert (
        build_hash_directory([1, 1, 1, 1, 2, 3, 9, 30], capacity=10)
        == [small] * 4 + [medium] * 2 + large
    )
    assert build_hash_directory([1, 1, 1, 1], capacity=10) == [Bucket(0, 0, 0)]


@pytest.mark.parametrize(("capacity", "key_bits"), [(None, 62), (25, 7), (10, 1)])
def test_matches_group_by_reference(spark, tmp_path, capacity, key_bits):
    result = TextIndex.build(
        table(spark, make_corpus()), str(tmp_path), capacity, key_bits
    ).verdicts()
    assert_same_rows(result, reference_exact_dedup(make_corpus()))
    assert_no_python_udfs(result)


def test_persisted_index_bounds_bucket_sizes_and_supports_lookup(spark, tmp_path):
    TextIndex.build(table(spark, make_corpus()), str(tmp_path), capacity=60)
    index = TextIndex(spark, str(tmp_path))
    bucket_counts = index.entries().groupBy("depth", "prefix", "page").count().collect()
    assert all(
        row["count"] <= (60 if row.page is None else 120) for row in bucket_counts
    )
    assert_same_rows(index.ids_of("text 1"), [(1,), (701,)])
    assert index.ids_of("the hot text").count() == 541
    assert index.ids_of("never seen").isEmpty()
