"""Vectorized tokenization and word hashing for Arrow batches of texts, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookup tables for word bytes: all but ASCII whitespace, or only ASCII letters, digits and non-ASCII characters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Intermediate arrays use about 20 times as much memory as the input text.
_CHUNK_BYTES = 1 << 20
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[2]
    return values ^ (values >> 31)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    non_empty = starts < ends
    deltas = np.bincount(starts[non_empty], minlength=size + 1) - np.bincount(
        ends[non_empty], minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains the words from ``bounds[t]`` up to
    ``bounds[t + 1]`` and starts at byte ``offsets[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, word_bytes: bytes = NOT_SPACE
    ) -> TokenizedTexts:
        """Tokenize texts into maximal runs of the bytes flagged in ``word_bytes``."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Spaces separate the texts, and the trailing padding keeps an 8-byte read in bounds for any word.
        data = b" ".join([b"", *encoded, b" " * 8])
        offsets = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[0::2] + 1
        return cls(
            data, starts, edges[1::2] + 1, np.searchsorted(starts, offsets), offsets
        )

    def __len__(self) -> int:
        return len(self.starts)

    def lowered(self) -> TokenizedTexts:
        """Return a copy with ASCII letters lowercased."""
        return TokenizedTexts(
            self.data.lower(), self.starts, self.ends, self.bounds, self.offsets
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for each of its words."""
        return np.repeat(text_values, self.counts())

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def before(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - self.per_word(self.bounds[:-1])

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.per_word(self.bounds[1:]) - np.arange(len(self))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        separators_and_words = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return separators_and_words.take(np.arange(1, 2 * len(self), 2))

    def leading(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word as an integer."""
        return self._bytes_at(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        sizes = self.ends - self.starts
        hashes = mix64(
            self.leading(8) ^ (sizes.astype(np.uint64) * _HASH_MULTIPLIERS[0])
        )
        pending, offset = np.flatnonzero(sizes > 8), 8
        while len(pending) and offset < _LONG_WORD_BYTES:
            next_bytes = self._bytes_at(
                self.starts[pending] + offset, np.minimum(sizes[pending] - offset, 8)
            )
            hashes[pending] = mix64(hashes[pending] ^ next_bytes)
            offset += 8
            pending = pending[sizes[pending] > offset]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def window_sums(self, values: np.ndarray, width: int, base: int = 1) -> np.ndarray:
        """Return a rolling polynomial in ``base`` over up to ``width`` values from each word, within its text."""
        sums, remaining = values.copy(), self.remaining()
        for offset in range(1, width):
            sums *= base
            np.add(
                sums[:-offset],
                values[offset:],
                out=sums[:-offset],
                where=remaining[:-offset] > offset,
            )
        return sums

    def window_hashes(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a rolling hash of the ``width`` words starting at each word, truncated at the end of its text."""
        return mix64(self.window_sums(hashes, width, _HASH_MULTIPLIERS[0]))

    def spans(self, is_marked: np.ndarray) -> list[list[tuple[int, int]]]:
        """Return each text's maximal runs of marked words as half-open ranges of word indices within that text."""
        marked = np.flatnonzero(is_marked)
        text_indices = self.text_of(marked)
        run_starts = np.flatnonzero(
            run_start_mask(marked - np.arange(len(marked)), text_indices)
        )
        starts = marked[run_starts] - self.bounds[text_indices[run_starts]]
        sizes = np.diff(run_starts, append=len(marked))
        spans = [[] for _ in self.counts()]
        for text_idx, start, size in zip(
            text_indices[run_starts].tolist(), starts.tolist(), sizes.tolist()
        ):
            spans[text_idx].append((start, start + size))
        return spans

    def without(self, index: int, spans: list[tuple[int, int]]) -> bytes:
        """Return the text at ``index`` with the given word spans and their trailing separators removed."""
        word_starts = np.append(
            self.starts[self.bounds[index] : self.bounds[index + 1]],
            self.offsets[index + 1] - 1,
        )
        edges = [
            self.offsets[index],
            *(word_starts[word_idx] for span in spans for word_idx in span),
            word_starts[-1],
        ]
        return b"".join(
            self.data[start:end] for start, end in zip(edges[0::2], edges[1::2])
        )

    def _bytes_at(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (
            np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[offsets]
            & _LOW_BYTE_MASKS[sizes]
        )


SPANS_SCHEMA = "array<struct<first_word: long, end_word: long>>"


def to_span_array(spans: list[list[tuple[int, int]]]) -> pa.Array:
    """Convert the result of ``TokenizedTexts.spans`` to an Arrow array matching ``SPANS_SCHEMA``."""
    return pa.array(
        spans, pa.list_(pa.struct({"first_word": pa.int64(), "end_word": pa.int64()}))
    )


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Group consecutive values into an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split a batch into chunks of whole texts, to limit memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes, dtype=np.int64) // _CHUNK_BYTES)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def make_text_udf(func: Callable[..., dict], schema: str) -> Callable[..., Column]:
    """Create a struct-returning Arrow UDF that applies ``func`` to chunks of a text column and any extra columns."""

    def run(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(columns[0])
        )
        return pa.concat_arrays(
            [pa.record_batch(values).to_struct_array() for values in results]
        )

    # Mark the UDF nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    return F.arrow_udf(run, schema).asNondeterministic()
