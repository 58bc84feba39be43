"""Tests for the block-partitioned Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from hopledger.llm import jaccard_join
from hopledger.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    link_similar_documents,
)
from hopledger.network import iteration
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
    rng = random.Random(5)
    footer = generate_words(rng, 40)
    cluster_base = generate_words(rng, 150)
    revision = generate_words(rng, 200)
    texts = [apply_random_edits(rng, cluster_base, rng.randrange(5)) for _ in range(90)]
    for _ in range(25):
        revision = apply_random_edits(rng, revision, 2)
        texts.append(revision)
    for size in [1, 2, 3, 4, 5, 6, 12, 30, 60, 60, 300, 12_000]:
        original = generate_words(rng, size)
        texts += [
            original,
            [word.upper() for word in original],
            apply_random_edits(rng, original, 2),
            original + footer,
        ]
    # Boundary cases: 9 of 10 shared three-word shingles and 4 of 5 five-word shingles are exactly at the thresholds.
    texts += [list("abcdefghijkl"[:size]) for size in (8, 9, 11, 12)] + [
        ["ha"] * 3,
        ["ha"] * 50,
    ]
    rng.shuffle(texts)
    return [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + EDGE_CASE_ROWS


def reference_jaccard_join(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    texts = [[word.lower() for word in split(text)] for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in texts
    ]
    exact_threshold = Fraction(str(threshold))

    def is_similar(left: set, right: set) -> bool:
        return (overlap := len(left & right)) > 0 and overlap >= exact_threshold * (
            len(left) + len(right) - overlap
        )

    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    labels = [(doc_id is None, doc_id) for doc_id, _ in rows]
    while labels != (
        next_labels := [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ):
        labels = next_labels
    return [
        (row[0], len(shingles), label[1], len(neighbors))
        for row, shingles, label, neighbors in zip(
            rows, shingle_sets, labels, adjacency
        )
    ]


def get_expected_representatives(rows: list[tuple]) -> set[tuple]:
    return {
        row
        for row, result in zip(rows, reference_jaccard_join(rows, 5, 0.8))
        if result[0] == result[2]
    }


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(5, 0.8, block_rows=7, block_shingles=5000, counter_bits=6),
        SimilarityConfig(1, 0.35, block_rows=20, counter_bits=12),
    ],
)
def test_links_and_components_match_all_pairs_reference(spark, similarity):
    expected = reference_jaccard_join(
        make_corpus(), similarity.shingle_words, similarity.threshold
    )
    assert_same_rows(
        link_similar_documents(table(spark, make_corpus()), similarity), expected
    )


def test_keeps_one_row_per_component_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(iteration, "MAX_BROADCAST_ROWS", -1)
    deduped_df = drop_near_duplicates(
        table(spark, make_corpus()), SimilarityConfig(block_rows=5, crowd_blocks=4)
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), get_expected_representatives(make_corpus())
    )
    assert_columns_pass_through(deduped_df)


def test_dense_clusters_use_few_tiles_and_preserve_bridging_links(spark, monkeypatch):
    rng = random.Random(3)
    original_multiply = jaccard_join._multiplied
    tile_row_counts = []

    def multiply_spy(tiles_df, similarity):
        tile_row_counts.append(tiles_df.count())
        return original_multiply(tiles_df, similarity)

    monkeypatch.setattr(jaccard_join, "_multiplied", multiply_spy)
    words = [f"w{i}" for i in range(400)]
    # The first two clusters are too dissimilar to link directly, but the bridge document is similar to both.
    clusters = [words[:100], words[14:114], words[200:300]]
    bridge = words[7:107]
    outlier = words[230:330]
    texts = [[*cluster, f"own{i}"] for cluster in clusters for i in range(200)] + [
        bridge,
        outlier,
    ]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    deduped_df = drop_near_duplicates(
        table(spark, rows), SimilarityConfig(block_rows=5, crowd_blocks=4)
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        expected := get_expected_representatives(rows),
    )
    assert len(expected) == 3
    # Each cluster spans 40 blocks, so computing all intra-cluster tiles would read every row 40 times.
    assert sum(tile_row_counts) < 6 * len(rows)


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
