"""Substring deduplication: remove passages that occur earlier in the corpus, using fixed-block anchors.

Each document is split into blocks of half a window, so every window contains a full block as its anchor.

1. Each shard sends its block keys and its probe keys (rolling hashes of the same length) to the partitions
   that own those keys. Sorted and compressed, a key takes under three bytes.
2. Each owner keeps the earliest block per key and requests its passage for the shards that probed it.
3. Those shards extend each hit word by word in both directions to find the exact duplicate span.
4. When several blocks share a key, the earliest may have different context than a later one that is also
   repeated. Unconfirmed candidate windows around these hits are therefore compared with each other.

A passage is sent once per shard regardless of how often it repeats there, which avoids hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hopledger.functions.columns import fill_null
from hopledger.llm.rows import null_to_max_long, unwrap_row, wrap_row
from hopledger.llm.words import (
    SPANS_SCHEMA,
    TokenizedTexts,
    coverage_mask,
    to_list_array,
    mix64,
    sorted_distinct,
    to_span_array,
    run_start_mask,
)
from hopledger.session import get_shuffle_partitions

# A key is its owner's partition id followed by this many bits. A collision only costs sending one extra passage.
_KEY_BITS = 32
_ROW_BYTES = 64


def _compress_int64(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers. Grouping by byte position makes leading zeros compress well."""
    planes = (
        np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    )
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _decompress_int64(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd"),
        np.uint8,
    )
    return np.frombuffer(planes.reshape(8, -1).T.tobytes(), "<i8")


def _compute_match_lengths(
    local: np.ndarray,
    source: np.ndarray,
    pairs: np.ndarray,
    step: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, in direction ``step`` and up to ``limits``."""
    lengths = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        local_pos, source_pos = pairs[:, active] + step * lengths[active]
        active = active[local[local_pos] == source[source_pos]]
        lengths[active] += 1
        active = active[lengths[active] < limits[active]]
    return lengths


@dataclass(frozen=True)
class _Shard:
    """A shard's distinct documents in corpus order, which sorts by id, shard and word position."""

    words: TokenizedTexts
    ids: np.ndarray
    document_of_row: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Shard:
        ids = rows["id"].to_numpy()
        fingerprints = rows["mark"].to_numpy()
        order = np.lexsort([fingerprints, ids])
        is_new = run_start_mask(ids[order], fingerprints[order])
        distinct = order[is_new]
        return cls(
            TokenizedTexts.of(rows["text"].take(distinct)),
            ids[distinct],
            (np.cumsum(is_new) - 1)[np.argsort(order)],
        )

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids[self.words.text_of(positions)]


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side logic for the four search steps. The number of key owners equals the number of shards."""

    window: int
    shards: int
    key_bits: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def keys(self, words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        return (
            words.window_hashes(hashes, self.block)
            % np.uint64(self.shards << self.key_bits)
        ).view(np.int64)

    def can_probe(self, words: TokenizedTexts) -> np.ndarray:
        return (words.remaining() >= self.block) & words.per_word(
            words.counts() >= self.window
        )

    def announce(self, rows: pa.Table) -> pa.Table:
        """Build one message per owner with the shard's earliest block per key and its remaining probe keys."""
        shard = _Shard.of(rows)
        keys = self.keys(shard.words, shard.words.hashes())
        is_probe = self.can_probe(shard.words)
        blocks = np.flatnonzero(is_probe & (shard.words.before() % self.block == 0))
        block_keys, first_indices, counts = np.unique(
            keys[blocks], return_index=True, return_counts=True
        )
        blocks = blocks[first_indices]
        is_probe[blocks] = False
        probe_keys = sorted_distinct(keys[is_probe])
        metadata = np.stack([shard.id_at(blocks), blocks, counts > 1])
        owners = np.flatnonzero(
            np.bincount(np.concatenate([block_keys, probe_keys]) >> self.key_bits)
        )

        def owner_slices(sorted_keys: np.ndarray) -> Iterator[slice]:
            return map(
                slice,
                *np.searchsorted(
                    sorted_keys, np.stack([owners, owners + 1]) << self.key_bits
                ),
            )

        def delta_encode(sorted_keys: np.ndarray) -> pa.Array:
            return pa.array(
                [
                    _compress_int64(np.diff(sorted_keys[s], prepend=0))
                    for s in owner_slices(sorted_keys)
                ],
                pa.binary(),
            )

        return pa.table(
            {
                "owner": owners,
                "shard": np.full(len(owners), rows["shard"][0].as_py()),
                "probe_keys": delta_encode(probe_keys),
                "block_keys": delta_encode(block_keys),
                "blocks": pa.array(
                    [_compress_int64(metadata[:, s]) for s in owner_slices(block_keys)],
                    pa.binary(),
                ),
            }
        )

    def look_up(self, messages: pa.Table) -> pa.Table:
        """Match probes to blocks. Each output row requests that ``shard`` send the block at ``place`` to ``asker``."""

        def decode_keys(column: str) -> tuple[np.ndarray, np.ndarray]:
            keys = [
                np.cumsum(_decompress_int64(packed))
                for packed in messages[column].to_pylist()
            ]
            return np.concatenate(keys), np.repeat(
                messages["shard"].to_numpy(), [len(chunk) for chunk in keys]
            )

        keys, shards = decode_keys("block_keys")
        metadata = np.hstack(
            [
                _decompress_int64(packed).reshape(3, -1)
                for packed in messages["blocks"].to_pylist()
            ]
        )
        order = np.lexsort([shards, metadata[0], keys])
        keys, shards, (_, positions, has_duplicate) = (
            keys[order],
            shards[order],
            metadata[:, order],
        )
        is_earliest = run_start_mask(keys)
        earliest = np.flatnonzero(is_earliest)
        has_duplicate[earliest] |= np.diff(earliest, append=len(keys)) > 1

        probe_keys, requesters = decode_keys("probe_keys")
        probe_keys = np.append(probe_keys, keys[~is_earliest])
        requesters = np.append(requesters, shards[~is_earliest])
        match_idx = np.searchsorted(keys, probe_keys)
        is_hit = np.append(keys, -1)[match_idx] == probe_keys
        hits, requesters = np.divmod(
            sorted_distinct(match_idx[is_hit] * self.shards + requesters[is_hit]),
            self.shards,
        )
        return pa.table(
            {
                "shard": shards[hits],
                "place": positions[hits],
                "asker": requesters,
                "has_twin": has_duplicate[hits] > 0,
            }
        )

    def send(self, rows: pa.Table, requests: pa.Table) -> pa.Table:
        """Return the requested blocks with their surrounding words, merging overlapping ranges into one passage."""
        shard = _Shard.of(rows)
        requests = requests.sort_by([("asker", "ascending"), ("place", "ascending")])
        words = shard.words
        requesters = requests["asker"].to_numpy()
        positions = requests["place"].to_numpy()
        text_indices = words.text_of(positions)
        starts = np.maximum(positions - self.block + 1, words.bounds[text_indices])
        ends = np.minimum(positions + self.window, words.bounds[text_indices + 1])
        run_starts = np.flatnonzero(
            run_start_mask(requesters) | (starts >= np.roll(ends, 1))
        )
        sizes = np.diff(run_starts, append=len(positions))
        byte_ranges = zip(
            words.starts[starts[run_starts]].tolist(),
            words.ends[ends[run_starts + sizes - 1] - 1].tolist(),
        )
        return pa.table(
            {
                "shard": requesters[run_starts],
                "id": shard.ids[text_indices[run_starts]],
                "sender": requests["shard"].to_numpy()[run_starts],
                "start": starts[run_starts],
                "text": pa.array(
                    [words.data[start:end] for start, end in byte_ranges], pa.binary()
                ),
                "blocks": to_list_array(
                    (positions - np.repeat(starts[run_starts], sizes)).astype(np.int32),
                    sizes,
                ),
                "has_twin": to_list_array(requests["has_twin"].to_numpy(), sizes),
            }
        )

    def extend(self, rows: pa.Table, passages: pa.Table) -> pa.Table:
        """Return a shard's confirmed duplicate spans and its unconfirmed candidate windows."""
        shard = _Shard.of(rows)
        shard_id = rows["shard"][0].as_py()
        hashes = shard.words.hashes()
        is_repeat, is_candidate = self._judged_windows(
            shard, shard_id, hashes, passages
        )
        candidates = np.flatnonzero(is_candidate & ~is_repeat)
        digests = np.repeat(np.array([[1], [2]], np.uint64), len(candidates), axis=1)
        for offset in range(self.window):
            digests = mix64(digests + hashes[candidates + offset])
        order = np.lexsort(digests)
        candidates = candidates[order]
        digests = digests[:, order].astype(np.int64)
        is_first_in_shard = run_start_mask(*digests)
        is_repeat[candidates[~is_first_in_shard]] = True
        candidates = candidates[is_first_in_shard]
        digests = digests[:, is_first_in_shard]

        edges = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
        starts = np.append(edges[0::2], candidates)
        return pa.table(
            {
                "shard": np.full(len(starts), shard_id),
                "id": shard.id_at(starts),
                "start": starts,
                "words": np.append(edges[1::2] - 1, candidates) + self.window - starts,
                "is_sure": np.arange(len(starts)) < len(edges) // 2,
                # Confirmed spans need no comparison, so key them by position and shard to spread them across tasks.
                "digest_high": np.append(edges[0::2], digests[0]),
                "digest_low": np.append(np.full(len(edges) // 2, shard_id), digests[1]),
            }
        )

    def _judged_windows(
        self, shard: _Shard, shard_id: int, hashes: np.ndarray, passages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks of window starts: confirmed by an earlier passage, and anchored on a duplicate block key."""
        words = shard.words
        source = TokenizedTexts.of(passages["text"])
        source_hashes = source.hashes()
        passage_idx = pc.list_parent_indices(
            passages["blocks"].combine_chunks()
        ).to_numpy()
        offsets, has_duplicate = (
            pc.list_flatten(passages[name]).to_numpy()
            for name in ("blocks", "has_twin")
        )
        blocks = source.bounds[passage_idx] + offsets
        block_keys = pa.array(self.keys(source, source_hashes)[blocks])
        match_idx = (
            pc.index_in(self.keys(words, hashes), block_keys).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(self.can_probe(words) & (match_idx >= 0))

        ids, senders, starts = (
            passages[name].to_numpy()[passage_idx[match_idx[hits]]]
            for name in ("id", "sender", "start")
        )
        is_earlier = np.where(
            senders == shard_id,
            starts + offsets[match_idx[hits]] < hits,
            senders < shard_id,
        )
        hits = hits[
            np.where(ids == shard.id_at(hits), is_earlier, ids < shard.id_at(hits))
        ]
        anchors = blocks[match_idx[hits]]
        has_duplicate = has_duplicate[match_idx[hits]]

        max_left = np.minimum(words.before()[hits], self.block - 1)
        max_right = np.minimum(words.remaining()[hits], self.window)
        pairs = np.stack([hits, anchors])
        left = _compute_match_lengths(
            hashes,
            source_hashes,
            pairs - 1,
            -1,
            np.minimum(max_left, source.before()[anchors]),
        )
        right = _compute_match_lengths(
            hashes,
            source_hashes,
            pairs,
            1,
            np.minimum(max_right, source.remaining()[anchors]),
        )
        is_repeat = coverage_mask(
            hits - left, hits + right - self.window + 1, len(words)
        )
        candidate_ranges = (hits - max_left)[has_duplicate], (
            hits + max_right - self.window + 1
        )[has_duplicate]
        return is_repeat, coverage_mask(*candidate_ranges, len(words))


def _remove_repeats(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    """Remove the word spans in ``repeats`` from a shard's rows."""
    shard = _Shard.of(rows)
    starts = repeats["start"].to_numpy()
    spans = shard.words.spans(
        coverage_mask(starts, starts + repeats["words"].to_numpy(), len(shard.words))
    )
    results = {
        "kept": pa.array(
            [shard.words.without(i, doc_spans) for i, doc_spans in enumerate(spans)],
            pa.binary(),
        ),
        "n_words": shard.words.counts(),
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ],
        "removed_spans": to_span_array(spans),
    }
    per_row = pa.table(results).take(shard.document_of_row)
    return per_row.append_column("has_text", pc.is_valid(rows["text"])).append_column(
        "row", rows["row"]
    )


def remove_repeated_substrings(
    documents: DataFrame, window_words: int = 50, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of ``window_words`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a prior position in the same document. Words are
    split on ASCII whitespace and compared by 64-bit hash, without normalization. Every row is returned with all its
    columns, the deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed_spans`` (ranges of word indices);
    these overwrite columns of the same names. Null text stays null. Null ids sort last, and a hash breaks ties
    between different texts with the same id. Rows with equal id and text count as one document and get the same result.
    Texts are never truncated, and empty input produces an empty result.
    ``shard_bytes`` sets how much text a task holds in memory at a time and does not affect the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    total_bytes = (
        documents.select(
            F.sum(fill_null(F.octet_length("text"), 0) + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    num_shards = max(
        get_shuffle_partitions(documents.sparkSession),
        math.ceil(total_bytes / shard_bytes),
    )
    search = _DuplicateSearch(window_words, num_shards, _KEY_BITS)

    rows = wrap_row(documents).select(
        null_to_max_long("row.doc_id").alias("id"),
        F.shiftrightunsigned(F.xxhash64("row.doc_id", "row.text"), 2).alias("mark"),
        F.col("row.text").alias("text"),
        F.col("row").withField("text", F.lit("")).alias("row"),
    )

    def partition_and_group(df: DataFrame, column: str) -> GroupedData:
        return (
            df.withColumn("task", F.col(column).cast("int"))
            .repartitionById(num_shards, "task")
            .groupBy("task")
        )

    # All four uses below reuse the same shuffle of the corpus.
    shards = partition_and_group(
        rows.withColumn("shard", F.expr(f"mark div {2**62 // num_shards + 1}")), "shard"
    )
    messages = shards.applyInArrow(
        lambda rows: search.announce(rows),
        "owner long, shard long, probe_keys binary, block_keys binary, blocks binary",
    )
    requests = partition_and_group(messages, "owner").applyInArrow(
        lambda messages: search.look_up(messages),
        "shard long, place long, asker long, has_twin boolean",
    )
    passages = shards.cogroup(partition_and_group(requests, "shard")).applyInArrow(
        lambda rows, requests: search.send(rows, requests),
        "shard long, id long, sender long, start long, text binary, blocks array<int>, has_twin array<boolean>",
    )
    matches = shards.cogroup(partition_and_group(passages, "shard")).applyInArrow(
        lambda rows, passages: search.extend(rows, passages),
        "shard long, id long, start long, words long, is_sure boolean, digest_high long, digest_low long",
    )
    # Each shard emits a candidate only once, so a window partition has at most one row per shard.
    digest_window = Window.partitionBy("digest_high", "digest_low", "is_sure").orderBy(
        "id", "shard", "start"
    )
    repeats = matches.withColumn("copy", F.row_number().over(digest_window)).where(
        "is_sure OR copy > 1"
    )
    result_ddl = f"kept binary, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}, has_text boolean"
    results = shards.cogroup(
        partition_and_group(repeats.select("shard", "start", "words"), "shard")
    ).applyInArrow(
        _remove_repeats, rows.schema.fromDDL(result_ddl).add(rows.schema["row"])
    )
    text = F.when(F.col("has_text"), F.col("kept").cast("string"))
    return unwrap_row(
        results,
        text=text,
        n_words="n_words",
        n_removed="n_removed",
        removed_spans="removed_spans",
    )
