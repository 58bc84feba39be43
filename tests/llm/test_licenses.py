"""Tests that LSH retrieves license notices at any offset and verification rejects false positives."""

from __future__ import annotations

import random

import pytest

from hopledger.llm import licenses
from hopledger.llm.license_notices import NOTICES
from hopledger.llm.licenses import LshConfig, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    generate_words,
    table,
)


def run_license_scan(spark, texts, **kwargs) -> list:
    return sorted(scan_licenses(table(spark, enumerate(texts)), **kwargs).collect())


def test_lsh_banding_meets_recall_target():
    config = LshConfig()
    assert config.least_similarity == pytest.approx(1 / 3)
    assert 1 - (1 - config.least_similarity**config.rows) ** config.bands >= 0.9999


def test_detects_each_notice_at_every_offset_without_matching_similar_licenses(spark):
    rng = random.Random(2)
    cases = [
        (name, notice, before, after)
        for name, notice in NOTICES
        for before in range(9)
        for after in (0, 1, 25)
    ]
    texts = [
        " ".join([*generate_words(rng, n), notice, *generate_words(rng, m)])
        for _, notice, n, m in cases
    ]
    for row, (name, _, before, _) in zip(run_license_scan(spark, texts), cases):
        assert [match[:3] for match in row.matches] == [(name, 1.0, before)]


def test_containment_is_exact_fraction_of_bigrams_within_window(spark):
    # The notice is synthetic.
    rng = random.Random(4)
    notice = [f"term{i}" for i in range(41)]
    copies = [
        [word if rng.random() > 0.08 else "other" for word in notice] for _ in range(60)
    ]
    scores = [
        len(set(zip(copy, copy[1:])) & set(zip(notice, notice[1:]))) / 40
        for copy in copies
    ]
    texts = [
        " ".join(generate_words(rng, 50)) + "\n" + " *\n* ".join(copy).upper()
        for copy in copies
    ]
    scattered_bigrams = " ".join(
        " ".join([*bigram, *generate_words(rng, 30)])
        for bigram in zip(notice, notice[1:])
    )
    results = run_license_scan(
        spark, [*texts, scattered_bigrams], notices=[("Made-Up", " ".join(notice))]
    )
    assert min(scores) < 0.8 < max(scores)
    assert [[match.containment for match in row.matches] for row in results] == [
        [s] * (s >= 0.8) for s in [*scores, 0]
    ]


def test_handles_edge_case_rows_when_notices_exceed_index_limit(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_INDEX_KEYS", 20_000)
    long_text = "all rights reserved " + "word " * 60_000 + NOTICES[-1][1]
    rows = [*EDGE_CASE_ROWS, (1, long_text), (9004, "Released under the MIT License")]
    result = scan_licenses(table(spark, rows))
    expected = {1: [NOTICES[-1][0], "LicenseRef-All-Rights-Reserved"], 9004: ["MIT"]}
    assert {row.doc_id: row.licenses for row in result.collect()} == {
        doc_id: [] for doc_id, _ in rows
    } | expected
    assert_no_python_udfs(result)


def test_rejects_notice_too_short_to_guarantee_recall(spark):
    with pytest.raises(ValueError, match="needs 3"):
        run_license_scan(spark, [], notices=[("MIT", "MIT License")])
