"""Tests that vectorized tokenization and hashing match per-word processing."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hopledger.llm.words import (
    LETTERS_AND_DIGITS,
    NOT_SPACE,
    TokenizedTexts,
    iter_chunk_slices,
)
from tests.llm.corpus import EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("word_bytes", "pattern"),
    [
        (NOT_SPACE, r"[^\x20\x09-\x0D]+"),
        (LETTERS_AND_DIGITS, r"[A-Za-z0-9\x80-\U0010ffff]+"),
    ],
)
def test_tokenization_matches_regex(word_bytes, pattern):
    texts = [text for _, text in EDGE_CASE_ROWS] + ["a".join(map(chr, range(300)))]
    tokenized = TokenizedTexts.of(pa.array(texts), word_bytes)
    expected = [re.findall(pattern, text or "") for text in texts]
    assert tokenized.strings().to_pylist() == [
        word.encode() for words in expected for word in words
    ]
    assert tokenized.counts().tolist() == [len(words) for words in expected]


def test_word_hashes_are_consistent_and_do_not_collide():
    rng = random.Random(1)
    words = [
        rng.choice("ab\0").join(
            "a" * rng.randrange(length_limit) for length_limit in (90, 9)
        )
        for _ in range(9000)
    ]
    hashes = TokenizedTexts.of(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_spans_stop_at_text_boundaries_and_are_removed_with_trailing_whitespace():
    tokenized = TokenizedTexts.of(pa.array([" a  b\nc ", None, "d e"]))
    spans = tokenized.spans(np.array([True, False, True, True, False]))
    assert spans == [[(0, 1), (2, 3)], [], [(0, 1)]]
    assert [
        tokenized.without(index, text_spans) for index, text_spans in enumerate(spans)
    ] == [b" b\n", b"", b"e"]


def test_chunks_cover_each_text_exactly_once():
    texts = pa.array(["x" * 700_000, None, "y" * 3_000_000, "z"])
    assert len(list(iter_chunk_slices(texts))) > 1
    assert (
        pa.concat_arrays(
            [texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts)]
        )
        == texts
    )
