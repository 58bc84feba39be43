"""Tests for suffix automaton decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest

from hopledger.llm.decontamination import remove_benchmark_passages
from hopledger.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    apply_random_edits,
    generate_words,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_text(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def find_window_matches(items: list[tuple], words: list) -> set[tuple]:
    windows = defaultdict(set)
    for name, item_words, size in items:
        for start in range(len(item_words) - size + 1 if item_words else 0):
            windows[tuple(item_words[start : start + size])].add(name)
    spans = (
        (start, start + size)
        for size in set(map(len, windows))
        for start in range(len(words) - size + 1)
    )
    return {
        (start, end, name)
        for start, end in spans
        for name in windows.get(tuple(words[start:end]), ())
    }


def test_automaton_finds_all_matches_of_overlapping_items():
    rng = random.Random(0)
    for _ in range(400):
        sequences = [
            rng.choices(range(3), k=rng.randrange(12)) for _ in range(rng.randrange(7))
        ]
        items = [
            (str(name), tokens, min(len(tokens), rng.randint(1, 6)))
            for name, tokens in enumerate(sequences)
        ]
        stream = rng.choices(range(4), weights=[5, 5, 5, 1], k=80)
        matches = SuffixAutomaton.of(items).matches(stream)
        assert {
            (start, end, name) for start, end, names in matches for name in names
        } == find_window_matches(items, stream)


@pytest.mark.parametrize(
    ("item_share", "part_bytes"), [(1.0, 2 << 20), (0.5, 2 << 20), (1.0, 400)]
)
def test_matches_sliding_window_reference(spark, item_share, part_bytes):
    rng = random.Random(6)
    questions = [generate_words(rng, size) for size in (2, 4, 9, 10, 11, 25, 60, 60)]
    questions += [questions[6][20:45] + questions[7][:5], ["Größe", "ÜBER", "x1"]]
    items = [(i + 5, " ".join(words)) for i, words in enumerate(questions)]
    items += [
        items[3],
        (5, "second text of one item"),
        (None, "an item without id"),
        (1, None),
        (2, "?!"),
    ]
    texts = [
        generate_words(rng, 40_000) + questions[5],
        "An item, WITHOUT id: größe Über x1; größe über x1".split(),
    ]
    for question in rng.choices(questions, k=120):
        passage = apply_random_edits(
            rng, question[rng.randrange(3) :], rng.randrange(3)
        )
        texts.append(
            generate_words(rng, rng.randrange(9))
            + passage
            + generate_words(rng, rng.randrange(3))
        )
    rows = [
        (i, rng.choice([" ", "_", ",\n"]).join(words)) for i, words in enumerate(texts)
    ] + EDGE_CASE_ROWS

    tokenized_items = [
        ("" if item_id is None else str(item_id), tokenize_text(text))
        for item_id, text in items
    ]
    sized_items = [
        (name, words, min(10, math.ceil(item_share * len(words))))
        for name, words in tokenized_items
    ]
    expected = []
    for doc_id, text in rows:
        matches = find_window_matches(sized_items, words := tokenize_text(text))
        matched_positions = {
            position for start, end, _ in matches for position in range(start, end)
        }
        clean_words = [
            word
            for position, word in enumerate(words)
            if position not in matched_positions
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted({name for *_, name in matches}),
                clean_words,
            )
        )
    result = remove_benchmark_passages(
        table(spark, rows),
        table(spark, items, ITEM_SCHEMA),
        item_share=item_share,
        part_bytes=part_bytes,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, row.item_ids, tokenize_text(row.text))
        for row in result.collect()
    ]
    assert_same_rows(actual, expected)


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    rows = [
        (1, "Keep this. What IS two-plus-two? And keep that!"),
        (2, "so what is two plus two"),
        (3, None),
    ]
    benchmark_df = table(spark, [(1, "what is two plus two")], ITEM_SCHEMA)
    result = remove_benchmark_passages(
        table(spark, rows), benchmark_df, max_hit_share=0.5
    )
    expected = [(1, "Keep this. And keep that!", [(2, 7)]), (3, None, [])]
    assert_same_rows(result.select("doc_id", "text", "removed_spans"), expected)
    assert_columns_pass_through(result)


def test_empty_benchmark_leaves_documents_unchanged(spark):
    result = remove_benchmark_passages(
        table(spark, EDGE_CASE_ROWS), table(spark, [], ITEM_SCHEMA), max_hit_share=0
    )
    assert_same_rows(result.select("doc_id", "text"), EDGE_CASE_ROWS)
