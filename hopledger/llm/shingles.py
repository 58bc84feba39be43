"""Word shingle sets, and a corpus-wide shingle ordering that sorts rare shingles first."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopledger.llm.words import TokenizedTexts, iter_chunk_slices, sorted_distinct
from hopledger.session import get_shuffle_partitions

_NOISE_DEVIATIONS = 3


def _shingle_start_mask(words: TokenizedTexts, width: int) -> np.ndarray:
    return (words.remaining() >= width) | (words.before() == 0)


def _split_into_sets(
    words: TokenizedTexts, keys: np.ndarray, width: int
) -> list[np.ndarray]:
    text_ranges = pairwise(words.bounds.tolist())
    return [
        sorted_distinct(keys[start : min(end, max(start + 1, end - width + 1))])
        for start, end in text_ranges
    ]


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text. A text shorter than ``width`` words is a single shingle."""
    words = TokenizedTexts.of(texts).lowered()
    return _split_into_sets(words, words.window_hashes(words.hashes(), width), width)


def build_frequency_ordered_sets(
    texts: pa.Array, width: int, levels: np.ndarray
) -> list[np.ndarray]:
    """Return each text's shingle set as sorted keys whose high bits encode shingle and word frequency."""
    words = TokenizedTexts.of(texts).lowered()
    hashes = words.hashes()
    bucket_mask = len(levels) - 1
    shingles = words.window_hashes(hashes, width)
    word_levels = (
        words.window_sums(
            levels[hashes.view(np.int64) & bucket_mask].astype(np.uint64), width
        )
        // width
    )
    shingle_levels = np.minimum(
        (levels[shingles.view(np.int64) & bucket_mask].astype(np.uint64) + 3) // 4, 15
    )
    return _split_into_sets(
        words, (shingle_levels << 60) | (word_levels << 52) | (shingles >> 12), width
    )


def compute_frequency_levels(
    documents: DataFrame, width: int, counter_bits: int
) -> np.ndarray:
    """Count words and shingles in ``2 ** counter_bits`` hash buckets and return each bucket's frequency level.

    Level 0 means the count is within collision noise. Above that, the excess count doubles every four levels.
    """
    size = 1 << counter_bits
    num_reducers = min(size, get_shuffle_partitions(documents.sparkSession))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                words = TokenizedTexts.of(batch["text"][chunk]).lowered()
                hashes = words.hashes()
                for keys in (
                    hashes,
                    words.window_hashes(hashes, width)[
                        _shingle_start_mask(words, width)
                    ],
                ):
                    np.add.at(counters, keys.view(np.int64) & (size - 1), 1)
        if counters.any():
            parts = np.array_split(counters.astype(np.float32), num_reducers)
            packed = [pa.compress(part, "zstd", asbytes=True) for part in parts]
            yield pa.record_batch(
                {
                    "part": range(num_reducers),
                    "bytes": [p.nbytes for p in parts],
                    "counts": packed,
                }
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            counts = np.frombuffer(
                pa.decompress(row["counts"], row["bytes"], "zstd"), np.float32
            )
            totals[row["part"]] = totals.get(row["part"], 0) + counts.astype(np.float64)
        for part, total in totals.items():
            yield pa.record_batch(
                {"part": [part], "counts": [total.astype(np.float32).tobytes()]}
            )

    partials = documents.select("text").mapInArrow(
        count_partition, "part long, bytes long, counts binary"
    )
    totals = partials.repartitionById(
        num_reducers, partials["part"].cast("int")
    ).mapInArrow(merge_counts, "part long, counts binary")
    counters = np.frombuffer(
        b"".join(row.counts for row in sorted(totals.collect())) or bytes(4 * size),
        np.float32,
    )
    noise_floor = float(np.median(counters))
    stddev = (noise_floor + 1) ** 0.5
    excess = np.maximum(counters - noise_floor - _NOISE_DEVIATIONS * stddev, 0) / stddev
    return np.ceil(4 * np.log2(1 + excess)).astype(np.uint8)
