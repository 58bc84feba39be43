"""Tests for anchor-based substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from hopledger.llm import substring_dedup
from hopledger.llm.substring_dedup import remove_repeated_substrings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    apply_random_edits,
    generate_words,
    split,
    table,
)


def make_corpus() -> list[tuple]:
    rng = random.Random(3)
    passages = [generate_words(rng, size) for size in (9, 10, 12, 19, 20, 21, 29, 70)]
    texts = [["la"] * 75, ["do", "re", "mi"] * 30, generate_words(rng, 30_000)]
    for _ in range(150):
        parts = [
            generate_words(rng, rng.randrange(12)),
            *rng.choices(passages, k=rng.randrange(5)),
        ]
        texts.append(
            apply_random_edits(
                rng, [word for part in parts for word in part], rng.randrange(3)
            )
        )
    texts += [generate_words(rng, 300, vocabulary=3) for _ in range(20)] + [
        apply_random_edits(rng, texts[2], 900)
    ]
    rng.shuffle(texts)
    return [
        (i * 3, rng.choice(" \n\t").join(words)) for i, words in enumerate(texts)
    ] + EDGE_CASE_ROWS


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen_windows, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed_positions.update(
                range(start, start + width) if window in seen_windows else ()
            )
            seen_windows.add(window)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            sorted(removed_positions),
            remaining_words,
            text is None,
        )
    return [results[row] for row in rows]


def outcome(row) -> tuple:
    removed_positions = [
        position for span in row.removed_spans for position in range(*span)
    ]
    return (
        row.doc_id,
        row.n_words,
        row.n_removed,
        removed_positions,
        split(row.text),
        row.text is None,
    )


@pytest.mark.parametrize(
    ("width", "shard_bytes", "key_bits"),
    [(20, 8 << 20, 32), (20, 20_000, 32), (7, 50_000, 32), (20, 50_000, 5)],
)
def test_matches_reference_regardless_of_sharding_and_hash_collisions(
    spark, monkeypatch, width, shard_bytes, key_bits
):
    monkeypatch.setattr(substring_dedup, "_KEY_BITS", key_bits)
    result = remove_repeated_substrings(table(spark, make_corpus()), width, shard_bytes)
    assert_same_rows(
        map(outcome, result.collect()), reference_substring_dedup(make_corpus(), width)
    )


def test_preserves_surrounding_text_and_other_columns(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\n\na  b c d\ty A b c d"),
        (None, "a b c d"),
        (3, None),
    ]
    result = remove_repeated_substrings(table(spark, rows), 4)
    assert_same_rows(
        result.select("doc_id", "text"),
        [rows[0], (2, " x\n\ny A b c d"), (None, ""), rows[3]],
    )
    assert_columns_pass_through(result)


def test_keeps_one_copy_of_passage_shared_by_rows_with_same_id(spark):
    result = remove_repeated_substrings(
        table(spark, [(1, "a b c d x"), (1, "y a b c d")]), 4
    )
    assert sorted(row.n_removed for row in result.collect()) == [0, 4]


def test_shuffles_corpus_only_once(spark, sample_data):
    result = remove_repeated_substrings(
        spark.read.parquet(f"{sample_data}/documents.parquet")
    ).select("n_removed")
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
    assert "hashpartitioning(task" not in final_plan
