"""Tests that Poisson resampling matches the target source weights and shuffles deterministically."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest

from hopledger.llm.mixing import mix_sources, poisson_quantiles
from tests.llm.corpus import assert_columns_pass_through, table

SCHEMA = "doc_id long, text string, source string"


def make_corpus() -> list[tuple]:
    doc_specs = (
        [("web", 10)] * 6000
        + [("books", 50)] * 300
        + [(None, 20)] * 200
        + [("spam", 10)] * 100
    )
    return [
        (doc_id, "x" * size, source) for doc_id, (source, size) in enumerate(doc_specs)
    ]


@pytest.mark.parametrize("rate", [0.01, 1.0, 3.7, 900.0])
def test_quantiles_invert_poisson_cdf(rate):
    pmf = (
        math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        for count in range(2000)
    )
    probabilities = np.random.default_rng(0).random(5000)
    assert (
        poisson_quantiles(rate, probabilities)
        == np.searchsorted(list(accumulate(pmf)), probabilities)
    ).all()


def test_character_counts_are_proportional_to_source_weights(spark):
    weights = {"web": 2, "books": 5, "": 1, "absent": 9}
    mixed_rows = (
        mix_sources(table(spark, make_corpus(), SCHEMA), weights, epochs=4)
        .select("doc_id", "text", "source")
        .collect()
    )
    chars_by_source = Counter()
    for row in mixed_rows:
        chars_by_source[row.source] += len(row.text)
    assert chars_by_source == pytest.approx(
        {"web": 80_000, "books": 200_000, None: 40_000}, rel=0.07
    )
    copy_counts = np.bincount(
        [row.doc_id for row in mixed_rows if row.source == "web"], minlength=6000
    )
    assert copy_counts.var() == pytest.approx(4 / 3, rel=0.08)


def test_order_is_globally_shuffled_and_depends_only_on_seed(spark):
    docs_df = table(spark, make_corpus(), SCHEMA)
    baseline, repartitioned, reseeded = (
        mix_sources(df, seed=seed).select("shuffle_key", "doc_id", "copy").collect()
        for df, seed in ((docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1))
    )
    assert baseline == repartitioned == sorted(baseline) != reseeded
    assert len({(row.doc_id, row.copy) for row in baseline}) == len(baseline)
    assert np.mean(
        [prev.doc_id < curr.doc_id for prev, curr in pairwise(baseline)]
    ) == pytest.approx(0.5, abs=0.03)


def test_handles_edge_case_rows_and_heavily_upsampled_source(spark):
    rows = [
        (1, "x" * 10_000, "long"),
        (2, "y", "tiny"),
        (2, "y", "tiny"),
        (None, None, "tiny"),
        (3, "", "blank"),
    ]
    mixed_df = mix_sources(table(spark, rows, SCHEMA))
    copy_counts = Counter(
        (row.doc_id, row.copy) for row in mixed_df.select("doc_id", "copy").collect()
    )
    null_id_copies = sorted(copy for doc_id, copy in copy_counts if doc_id is None)
    assert null_id_copies == list(range(len(null_id_copies))) and len(
        null_id_copies
    ) == pytest.approx(2500, rel=0.1)
    assert {count for (doc_id, _), count in copy_counts.items() if doc_id == 2} == {2}
    assert not any(doc_id == 3 for doc_id, _ in copy_counts)
    assert_columns_pass_through(mixed_df)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(table(spark, [], SCHEMA), {"web": -1})
