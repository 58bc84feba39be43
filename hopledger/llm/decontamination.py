"""Remove benchmark passages from training documents using a suffix automaton built from the benchmark items.

The automaton is broadcast and documents are scanned within their partitions, so the corpus is not shuffled.
A benchmark too large for one automaton is split into parts, each of which costs one more scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import fill_null
from hopledger.llm.rows import document_key, unwrap_row, wrap_row
from hopledger.llm.suffix_automaton import SuffixAutomaton
from hopledger.llm.words import (
    LETTERS_AND_DIGITS,
    SPANS_SCHEMA,
    TokenizedTexts,
    to_span_array,
    make_text_udf,
)
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.ordered import OrderedRows
from hopledger.session import cut_lineage, store_with_metrics


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into parts that exceed ``part_bytes`` by at most one item."""
    items = (
        benchmark.select(
            fill_null(F.col("item_id").cast("string"), "").alias("name"), "text"
        )
        .dropna()
        .distinct()
    )
    item_bytes = F.octet_length("name") + F.octet_length("text")
    items, item_count, total_bytes = store_with_metrics(
        items, F.count("*"), fill_null(F.sum(item_bytes), 0)
    )
    if total_bytes <= part_bytes:
        return [items]
    with_offsets = cut_lineage(
        OrderedRows.of(items, [], ["name", "text"], item_count)
        .running_sum(end=item_bytes)
        .rows
    )
    return [
        with_offsets.where(F.floor(F.col("end") / part_bytes) == part)
        for part in range(total_bytes // part_bytes + 1)
    ]


def _build_lookup_tables(
    items: pa.Table, match_words: int, item_share: float
) -> tuple[pa.Array, np.ndarray, dict]:
    """Return the items' vocabulary, the minimum match length for each vocabulary word, and the automaton's fields."""
    words = TokenizedTexts.of(items["text"], LETTERS_AND_DIGITS).lowered()
    encoded = words.strings().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    thresholds = [
        min(match_words, math.ceil(round(item_share * count, 9)))
        for count in words.counts().tolist()
    ]
    min_match_lengths = np.full(len(encoded.dictionary) + 1, match_words)
    np.minimum.at(
        min_match_lengths, word_ids, words.per_word(np.array(thresholds, np.int64))
    )
    sequences = (word_ids[start:end].tolist() for start, end in pairwise(words.bounds))
    automaton = SuffixAutomaton.of(
        list(zip(items["name"].to_pylist(), sequences, thresholds))
    )
    return encoded.dictionary, min_match_lengths, vars(automaton)


def _find_candidate_runs(
    words: TokenizedTexts, word_ids: np.ndarray, min_match_lengths: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Return the text index, start and end of each run of in-vocabulary words long enough to contain a match.

    An out-of-vocabulary word resets the automaton to its root, so only these runs need to be scanned.
    """
    in_vocab = word_ids >= 0
    continues_run = in_vocab & np.roll(in_vocab, 1) & (words.before() > 0)
    starts = np.flatnonzero(in_vocab & ~continues_run)
    ends = np.flatnonzero(in_vocab & ~np.roll(continues_run, -1)) + 1
    is_candidate = ends - starts >= np.minimum.reduceat(
        min_match_lengths[word_ids], starts
    )
    return zip(
        words.text_of(starts[is_candidate]).tolist(),
        starts[is_candidate].tolist(),
        ends[is_candidate].tolist(),
    )


def _make_scan_udf(
    part: DataFrame, match_words: int, item_share: float
) -> Callable[..., Column]:
    """Build a UDF that finds this part's items in a text and merges in the spans matched by other parts."""
    lookup_tables = part.sparkSession.sparkContext.broadcast(
        _build_lookup_tables(part.toArrow(), match_words, item_share)
    )

    def scan(texts: pa.Array, prior_spans: pa.Array) -> dict:
        vocabulary, min_match_lengths, automaton_fields = lookup_tables.value
        automaton = SuffixAutomaton(**automaton_fields)
        words = TokenizedTexts.of(texts, LETTERS_AND_DIGITS)
        word_ids = (
            pc.index_in(words.lowered().strings(), vocabulary).fill_null(-1).to_numpy()
        )
        is_hit = np.zeros(len(words), bool)
        matched_items = [set() for _ in range(len(texts))]
        for text_index, start, end in _find_candidate_runs(
            words, word_ids, min_match_lengths
        ):
            for match_start, match_end, item_ids in automaton.matches(
                word_ids[start:end].tolist()
            ):
                is_hit[start + match_start : start + match_end] = True
                matched_items[text_index] |= item_ids
        for start, prior_text_spans in zip(words.bounds, prior_spans.to_pylist()):
            for span in prior_text_spans or ():
                is_hit[start + span["first_word"] : start + span["end_word"]] = True
        spans = words.spans(is_hit)
        cleaned_texts = [
            words.without(i, text_spans) if text_spans else None
            for i, text_spans in enumerate(spans)
        ]
        return {
            "n_words": words.counts(),
            "n_hit": [
                sum(end - start for start, end in text_spans) for text_spans in spans
            ],
            "spans": to_span_array(spans),
            "items": pa.array(
                [list(item_ids) for item_ids in matched_items], pa.list_(pa.string())
            ),
            "rest": pa.array(cleaned_texts, pa.binary()),
        }

    return make_text_udf(
        scan,
        f"n_words long, n_hit long, spans {SPANS_SCHEMA}, items array<string>, rest binary",
    )


def _with_matches(
    rows: DataFrame, parts: list[DataFrame], match_words: int, item_share: float
) -> DataFrame:
    """Add the ``spans`` and ``items`` matched by these benchmark parts, scanning with one automaton at a time."""
    null_spans = F.lit(None).cast(SPANS_SCHEMA)
    if not parts:
        return rows.withColumns(
            {"spans": null_spans, "items": F.lit(None).cast("array<string>")}
        )
    keyed = rows.withColumn("document", document_key("row.doc_id", "row.text"))

    def find_matches(part: DataFrame) -> DataFrame:
        scanned = keyed.withColumn(
            "found",
            _make_scan_udf(part, match_words, item_share)("row.text", null_spans),
        )
        return cut_lineage(
            scanned.where("found.n_hit > 0").select(
                "document", "found.spans", "found.items"
            )
        )

    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "items")
    )
    matches = (
        reduce(DataFrame.union, map(find_matches, parts))
        .groupBy("document")
        .agg(*agg_exprs)
    )
    return keyed.join(allow_skew_join(matches), "document", "left")


def remove_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    match_words: int = 10,
    item_share: float = 1.0,
    max_hit_share: float = 1.0,
    part_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove passages that match at least ``match_words`` consecutive words of an item, or ``item_share`` of it.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared exactly after ASCII lowercasing.
    A document is dropped if more than ``max_hit_share`` of its words match. Every other row is returned with
    all its columns, the cleaned ``text``, ``n_words``, ``n_hit``, ``removed_spans`` as word index ranges,
    and the matched ``item_ids`` as sorted strings; these overwrite any columns with the same names.

    Rows are processed independently, regardless of id. Null text has no words and stays null. An item without
    words matches nothing, items sharing an ``item_id`` are reported as one, and a null ``item_id`` is reported
    as ''. Texts are never truncated. Empty input gives an empty result, and an empty benchmark changes no text.
    Each automaton is built from ``part_bytes`` of items and is about 100 times that size; this setting does
    not affect the result.
    """
    if match_words < 1 or not 0 < item_share <= 1:
        raise ValueError(
            "a match needs at least one word, and the share of an item must lie in (0, 1]"
        )
    *earlier_parts, last_part = _split_benchmark(benchmark, part_bytes)
    rows = _with_matches(wrap_row(documents), earlier_parts, match_words, item_share)
    scanned = rows.withColumn(
        "found", _make_scan_udf(last_part, match_words, item_share)("row.text", "spans")
    )
    return unwrap_row(
        scanned.where(F.col("found.n_hit") <= F.col("found.n_words") * max_hit_share),
        text=F.coalesce(F.col("found.rest").cast("string"), "row.text"),
        n_words="found.n_words",
        n_hit="found.n_hit",
        removed_spans="found.spans",
        item_ids=F.sort_array(
            F.array_union("found.items", F.coalesce("items", F.array()))
        ),
    )
