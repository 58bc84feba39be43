"""Tests for the co-trained quality and toxicity classifiers on held-out data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hopledger.llm.quality import CoTrainingConfig, train_quality_model
from hopledger.llm.rows import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    generate_words,
    table,
)

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_predicts_held_out_labels_with_calibrated_scores(spark, large_data):
    docs_df, labels_df = (
        read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.where("doc_id % 3 > 0"))
    held_out = (
        model.score(docs_df)
        .drop("text")
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    # Skip low-quality documents when evaluating toxicity: the sample data can label them toxic without any toxic words.
    for label, rows in (
        ("quality", held_out),
        ("toxic", held_out[held_out.quality == 1]),
    ):
        assert np.mean((rows[f"{label}_score"] - rows[label]) ** 2) < 0.01
    is_clean = (held_out.quality == 1) & (held_out.toxic == 0)
    assert held_out.kept[is_clean].mean() > 0.99
    assert held_out.kept[~is_clean].mean() < 0.03


def test_co_training_learns_unlabelled_patterns_from_pseudo_labels(spark):
    rng = random.Random(7)
    styles = {
        "plain": " ".join,
        "symbols": "### ".join,
        "stutter": lambda words: " ".join(sorted(words[:6] * 10)),
    }
    labelled = [("plain", "library"), ("plain", "library"), ("symbols", "farm")] * 200
    unlabelled = [("stutter", "farm"), ("symbols", "mill"), ("plain", "press")] * 200
    doc_specs = [*labelled, *unlabelled, ("stutter", "unheard of")]
    rows = [
        (n, styles[style](generate_words(rng, 60)), source, "en", 0)
        for n, (style, source) in enumerate(doc_specs)
    ]
    docs_df = table(spark, rows, SCHEMA)
    labels_df = table(
        spark,
        [(n, int(style == "plain"), None) for n, (style, _) in enumerate(labelled)],
        LABEL_SCHEMA,
    )
    baseline, co_trained = (
        train_quality_model(
            docs_df, labels_df, CoTrainingConfig({"quality": 1}, exchanges=exchanges)
        )
        for exchanges in (0, 2)
    )
    assert min(co_trained.pseudo_labels_received.values()) >= 200
    assert (
        sum(
            weight < -1 for weight in co_trained.classifiers[0]["metadata"].flag_weights
        )
        == 2
    )
    repetitive_df = docs_df.where("source = 'unheard of'")
    assert [
        model.score(repetitive_df).first().kept for model in (baseline, co_trained)
    ] == [True, False]


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # The texts are synthetic: x0 to x399 are placeholders for toxic words.
    rng = random.Random(3)
    toxic = [f"x{i}" for i in range(400)]
    clean = ["y100"] * 800
    labelled = (toxic + clean) * 8
    words = [*labelled, *toxic, *clean]
    rows = [
        (n, " ".join([word, *generate_words(rng, 20, 50)]), "web", "en", 0)
        for n, word in enumerate(words)
    ]
    docs_df = table(spark, rows, SCHEMA)
    labels_df = table(
        spark,
        [(n, None, int(word in toxic)) for n, word in enumerate(labelled)],
        LABEL_SCHEMA,
    )
    model = train_quality_model(docs_df, labels_df, CoTrainingConfig({"toxic": 0}))
    held_out_df = model.score(docs_df.where(f"doc_id >= {len(labelled)}")).orderBy(
        "doc_id"
    )
    assert [row.kept for row in held_out_df.collect()] == [False] * len(toxic) + [
        True
    ] * len(clean)


@pytest.mark.parametrize(
    "labels",
    [[], [(9001, 1, 0), (9004, 1, None), (9005, 1, 0), (9005, 0, 0), (None, 0, 1)]],
)
def test_keeps_non_blank_edge_case_rows_without_negative_examples(spark, labels):
    rows = [
        (*row, None, None, None)
        for row in [
            *EDGE_CASE_ROWS,
            (1, " ".join(generate_words(random.Random(0), 200_000))),
        ]
    ]
    docs_df = table(spark, rows, SCHEMA)
    scored_df = train_quality_model(docs_df, table(spark, labels, LABEL_SCHEMA)).score(
        docs_df
    )
    assert_same_rows(
        scored_df.select("doc_id", "kept"),
        [(row[0], bool((row[1] or "").strip())) for row in rows],
    )
    assert_columns_pass_through(scored_df)
