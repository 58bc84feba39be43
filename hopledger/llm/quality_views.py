"""Text and metadata feature views for the quality classifiers.

A view is a struct of ``measures`` (dense numeric features) and ``flags`` (indices of active binary features).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from hopledger.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    to_list_array,
    mix64,
    sorted_distinct,
    make_text_udf,
)
from hopledger.session import cut_lineage

NUM_METADATA_FLAGS = 512

# Character classes for ratio features: uppercase, digits, punctuation, ! and ?, newlines, other symbols.
_CHAR_CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"\n",
    b"#$%&*+<=>[\\]^`{|}~",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next((1 + index for index, chars in enumerate(_CHAR_CLASSES) if byte in chars), 0)
    for byte in range(256)
)
NUM_TEXT_STATS = len(_CHAR_CLASSES) + 4

# Smoothing terms added to the ratio denominators so that very short texts do not produce extreme values.
_PADDING_BYTES, _PADDING_WORDS = 120, 20
_LONG_TEXT_WORDS = 2000
_STEM_BYTES = (4, 6)
# G-test critical value at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8


def _extract_terms(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Stack word hashes and prefix hashes, one row per term type. Prefixes act as stems to match other word forms."""
    return np.stack(
        [hashes, *(mix64(words.leading(size)) for size in _STEM_BYTES)]
    ).view(np.int64)


def _extract_distinct_terms(texts: pa.Array) -> dict:
    words = TokenizedTexts.of(texts, LETTERS_AND_DIGITS).lowered()
    terms = _extract_terms(words, words.hashes())
    term_sets = [
        sorted_distinct(terms[:, start:end].ravel())
        for start, end in pairwise(words.bounds)
    ]
    return {
        "terms": to_list_array(
            np.concatenate(term_sets), [len(term_set) for term_set in term_sets]
        )
    }


def select_significant_terms(examples: DataFrame, num_targets: int) -> list[int]:
    """Return the terms in ``text`` significantly associated with failing any label in ``passes``, using a G-test."""
    labels = [F.col("passes")[target] for target in range(num_targets)]
    counts = F.array(
        *(
            F.struct(F.count(label).alias("judged"), F.count_if(~label).alias("failed"))
            for label in labels
        )
    )
    doc_terms = make_text_udf(_extract_distinct_terms, "terms array<long>")(
        "text"
    ).alias("own")
    terms = examples.select("passes", doc_terms).select(
        "passes", F.explode("own.terms").alias("term")
    )
    terms = terms.groupBy("term").agg(counts.alias("counts"))
    terms = cut_lineage(
        terms.where(F.exists("counts", lambda label_counts: label_counts["failed"] > 2))
    )

    selected_terms = set()
    for target, total in enumerate(examples.select(counts).first()[0]):
        if 0 < total.failed < total.judged:
            num_labelled, num_failed = (
                F.col("counts")[target][name] for name in ("judged", "failed")
            )
            expected_failed = num_labelled * (total.failed / total.judged)
            cells = (num_failed, expected_failed), (
                num_labelled - num_failed,
                num_labelled - expected_failed,
            )
            g_statistic = 2 * sum(
                F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
                for observed, expected in cells
            )
            significant_terms = terms.where(
                (num_failed > expected_failed) & (g_statistic > _SIGNIFICANCE_THRESHOLD)
            )
            selected_terms.update(
                row.term for row in significant_terms.select("term").collect()
            )
    return sorted(selected_terms)


def _compute_text_stats(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Compute square-root-scaled ratios of character classes, consecutive repeats, duplicate bigrams and long words.

    The last feature is the text length, which accounts for longer texts matching more terms by chance.
    """
    num_texts = len(words.counts())
    char_classes = np.frombuffer(words.data.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    positions = np.flatnonzero(char_classes)
    text_indices = np.repeat(
        np.arange(num_texts), np.diff(np.searchsorted(positions, words.offsets))
    )
    char_counts = np.bincount(
        text_indices * len(_CHAR_CLASSES) + char_classes[positions] - 1,
        minlength=num_texts * len(_CHAR_CLASSES),
    )

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds))

    bigrams = words.window_hashes(hashes, 2)
    consecutive_repeats = count_per_text(
        (hashes == np.roll(hashes, 1)) & (words.before() > 0)
    )
    duplicate_bigrams = [
        end - start - len(sorted_distinct(bigrams[start:end]))
        for start, end in pairwise(words.bounds.tolist())
    ]
    anomaly_counts = np.column_stack(
        [
            consecutive_repeats,
            duplicate_bigrams,
            count_per_text(words.ends - words.starts > 30),
        ]
    )
    char_ratios = (
        char_counts.reshape(num_texts, -1)
        / (np.diff(words.offsets) + _PADDING_BYTES)[:, None]
    )
    word_counts = words.counts()[:, None]
    return np.sqrt(
        np.hstack(
            [
                char_ratios,
                anomaly_counts / (word_counts + _PADDING_WORDS),
                word_counts / (word_counts + _LONG_TEXT_WORDS),
            ]
        )
    )


def text_view(text_column: str, terms: Sequence[int]) -> Column:
    """Build the text view: statistics over the full text and the indices of the ``terms`` it contains."""

    def extract_features(texts: pa.Array) -> dict:
        words = TokenizedTexts.of(texts, LETTERS_AND_DIGITS)
        lowercased = words.lowered()
        hashes = lowercased.hashes()
        term_indices = (
            pc.index_in(
                _extract_terms(lowercased, hashes).ravel(), pa.array(terms, pa.int64())
            )
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(term_indices >= 0)
        vocab_size = max(1, len(terms))
        text_indices = words.text_of(hits % max(1, len(words)))
        text_indices, flags = np.divmod(
            sorted_distinct(text_indices * vocab_size + term_indices[hits]), vocab_size
        )
        return {
            "measures": to_list_array(
                _compute_text_stats(words, hashes).astype(np.float32).ravel(),
                [NUM_TEXT_STATS] * len(texts),
            ),
            "flags": to_list_array(
                flags.astype(np.int32), np.bincount(text_indices, minlength=len(texts))
            ),
        }

    return make_text_udf(extract_features, "measures array<float>, flags array<int>")(
        text_column
    )


def metadata_view(row: Column, fields: Mapping[str, DataType]) -> Column:
    """Build the metadata view by feature hashing each field, including nulls. Numeric values are bucketed by log2."""

    def hash_feature(name: str) -> Column:
        value = (
            F.floor(F.log2(row[name]))
            if isinstance(fields[name], NumericType)
            else row[name]
        )
        return F.pmod(
            F.xxhash64(F.lit(name), value.cast("string")), F.lit(NUM_METADATA_FLAGS)
        )

    flags = F.array_distinct(F.array(*map(hash_feature, fields)).cast("array<int>"))
    return F.struct(
        F.array().cast("array<float>").alias("measures"), flags.alias("flags")
    )
