"""License notice detection using MinHash LSH for candidate retrieval and shingle containment for verification.

Each text is split into word-bigram shingles and scanned in overlapping windows. A notice becomes a candidate
when one of its windows shares a band key with a document window, and is verified by the fraction of its shingles
found near that window. Both steps run map-side, so only verified matches are shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import evaluate_once, nested_literal, fill_null
from hopledger.llm.license_notices import NOTICES

# The broadcast index has one key per notice word and band. Notices beyond this limit go into additional scans.
MAX_INDEX_KEYS = 2_000_000

_WORD = r"[\p{L}\p{N}]+"
_LEAST_NOTICE_WORDS = 3


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: ``window`` shingles per window, a step of ``stride`` shingles, and ``rows`` MinHashes per band.

    The number of bands is chosen so that any verbatim notice is retrieved with probability at least ``recall``.
    """

    window: int = 6
    stride: int = 4
    rows: int = 2
    recall: float = 0.9999

    def __post_init__(self) -> None:
        if not (
            0 < self.stride < self.window and self.rows > 0 and 0 < self.recall < 1
        ):
            raise ValueError(
                "windows must overlap, a band needs a row, and the recall must lie in (0, 1)"
            )

    @property
    def least_similarity(self) -> float:
        """Worst-case Jaccard similarity between the best-aligned windows of a text and a notice it contains."""

        def similarity(size: int) -> float:
            overlap = min(size, math.ceil((size + self.window - self.stride) / 2))
            return overlap / (self.window + size - overlap)

        return min(map(similarity, range(_LEAST_NOTICE_WORDS - 1, self.window + 1)))

    @property
    def bands(self) -> int:
        """Minimum number of bands such that 1 - (1 - similarity ** rows) ** bands >= recall."""
        miss_probability = 1 - self.least_similarity**self.rows
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_probability))
            if miss_probability
            else 1
        )


def _hash_shingles(text: Column) -> Column:
    """Hash each word bigram, ignoring case and punctuation."""

    def hash_bigrams(words: Column) -> Column:
        count = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(
            F.slice(words, 1, count),
            F.slice(words, 2, count),
            lambda left, right: F.xxhash64(left, right),
        )

    return evaluate_once(
        F.regexp_extract_all(F.lower(fill_null(text, "")), F.lit(_WORD), 0),
        hash_bigrams,
    )


def _with_band_keys(df: DataFrame, config: LshConfig, stride: int) -> DataFrame:
    """Explode ``shingles`` into one row per window and band, adding the window ``start`` and band ``key``."""
    last_index = F.size("shingles") - 1
    starts = F.sequence(
        F.lit(0),
        F.greatest(last_index - config.window + stride, F.lit(0)),
        F.lit(stride),
    )
    # Scalar columns and one row per band keep the hashing within whole-stage codegen.
    shingle_columns = {
        f"shingle_{offset}": fill_null(
            F.get("shingles", F.least(F.col("start") + offset, last_index)), 0
        )
        for offset in range(config.window)
    }
    seeds = [f"seed_{row}" for row in range(config.rows)]

    def derive_seeds(band: Column) -> Column:
        return F.struct(*(F.xxhash64(band, F.lit(seed)).alias(seed) for seed in seeds))

    def minhash(seed: str) -> Column:
        return F.least(
            *(
                F.xxhash64(F.col(name).bitwiseXOR(F.col(seed)))
                for name in shingle_columns
            )
        )

    windows = df.withColumn("start", F.explode_outer(starts)).withColumns(
        shingle_columns
    )
    bands = windows.select(
        "*",
        F.inline(F.array(*(derive_seeds(F.lit(band)) for band in range(config.bands)))),
    )
    return bands.select(
        *df.columns, "start", F.xxhash64(*map(minhash, seeds)).alias("key")
    )


def _batch_notices(
    notices: Sequence[tuple[str, str]], num_bands: int
) -> Iterator[list[dict]]:
    batch, num_keys = [], 0
    for notice_id, (name, text) in enumerate(notices):
        num_words = len(re.findall(r"[^\W_]+", text))
        if not _LEAST_NOTICE_WORDS <= num_words <= MAX_INDEX_KEYS // num_bands:
            raise ValueError(
                f"a notice of {name} needs {_LEAST_NOTICE_WORDS} to {MAX_INDEX_KEYS // num_bands} words"
            )
        if num_keys + num_words * num_bands > MAX_INDEX_KEYS:
            yield batch
            batch, num_keys = [], 0
        batch.append({"notice": notice_id, "license": name, "text": text})
        num_keys += num_words * num_bands
    yield batch


def _verify_candidates(
    windows: DataFrame, batch: list[dict], config: LshConfig, min_containment: float
) -> DataFrame:
    """Return a ``match`` for each band collision where the notice meets ``min_containment`` near the window."""
    notice_rows = F.inline(
        nested_literal(
            batch, "array<struct<notice: int, license: string, text: string>>"
        )
    )
    notices = windows.sparkSession.range(1, numPartitions=1).select(notice_rows)
    notices = notices.select(
        "notice", "license", _hash_shingles(F.col("text")).alias("shingles")
    )
    index = _with_band_keys(notices, config, stride=1).groupBy("key", "notice")
    index = index.agg(F.min("start").alias("earliest"), F.max("start").alias("latest"))
    details = notices.selectExpr(
        "notice",
        "license",
        "array_distinct(shingles) AS wanted",
        "size(shingles) AS size",
    )

    padding = config.window + F.ceil(F.col("size") * (1 - min_containment)).cast("int")
    offset = F.greatest(F.col("start") - F.col("latest") - padding, F.lit(0))
    region = F.slice(
        "shingles",
        offset + 1,
        F.col("start") - F.col("earliest") + F.col("size") + padding - offset,
    )
    shared_shingles = F.array_intersect("wanted", region)
    containment = F.size(shared_shingles) / F.size("wanted")
    match = F.struct(
        "license",
        containment.alias("containment"),
        (offset + F.array_position(region, F.get(shared_shingles, 0)) - 1).alias(
            "first_word"
        ),
        (F.col("size") + 1).alias("n_words"),
    )
    candidates = windows.join(F.broadcast(index), "key").join(
        F.broadcast(details), "notice"
    )
    return candidates.where(containment >= min_containment).select(
        "doc_id", "notice", match.alias("match")
    )


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Drop matches mostly covered by one with higher containment, as related notices differ by only a word or two."""

    def supersedes(other: Column, match: Column) -> Column:
        ends = (span["first_word"] + span["n_words"] for span in (other, match))
        overlap = F.least(*ends) - F.greatest(other["first_word"], match["first_word"])
        return (other["containment"] > match["containment"]) & (
            2 * overlap > match["n_words"]
        )

    return F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: supersedes(other, match)),
    )


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_containment: float = 0.8,
    config: LshConfig = LshConfig(),
) -> DataFrame:
    """Return the sorted ``licenses`` detected for each ``doc_id`` and the supporting ``matches``.

    ``notices`` are (license, text) pairs whose text has at least three words. A notice matches when at least
    ``min_containment`` of its distinct bigrams occur close together. Each match contains the ``license``, the
    ``containment``, the ``first_word`` of the best occurrence (earliest on ties), and the notice length ``n_words``.
    Null or empty texts have no matches. Rows sharing an ID, including a null ID, are merged into one result.
    Other columns are ignored. Texts are never truncated, and empty input produces an empty result.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must lie in (0, 1]")
    shingled = documents.select(
        "doc_id", _hash_shingles(F.col("text")).alias("shingles")
    )
    windows = _with_band_keys(shingled, config, config.stride)
    scans = (
        _verify_candidates(windows, batch, config, min_containment)
        for batch in _batch_notices(notices, config.bands)
    )
    best_match = F.max_by(
        "match", F.struct("match.containment", -F.col("match.first_word"))
    ).alias("match")
    matches = reduce(DataFrame.union, scans).groupBy("doc_id", "notice").agg(best_match)
    doc_matches = matches.unionByName(
        documents.select("doc_id"), allowMissingColumns=True
    ).groupBy("doc_id")
    doc_matches = doc_matches.agg(F.sort_array(F.collect_set("match")).alias("matches"))
    doc_matches = doc_matches.withColumn(
        "matches", _resolve_overlapping_matches(F.col("matches"))
    )
    return doc_matches.select(
        "doc_id", F.array_distinct("matches.license").alias("licenses"), "matches"
    )
