"""Mix sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import nested_literal, fill_null
from hopledger.llm.rows import deterministic_uniform, unwrap_row
from hopledger.network.iteration import broadcast_if_small
from hopledger.session import store_with_metrics, get_shuffle_partitions

# Explode heavily replicated documents in two steps to avoid building a large array in a single row.
_COPIES_PER_STEP = 1024
# Less than 1e-15 of the Poisson probability mass lies more than _TAIL_CUTOFF * (stddev + 1) from the mean.
_TAIL_CUTOFF = 12


def poisson_quantiles(rate: float, shares: np.ndarray) -> np.ndarray:
    """For each probability in ``shares``, return the smallest count at which the Poisson(``rate``) CDF exceeds it."""
    if rate == 0:
        return np.zeros(len(shares), np.int64)
    half_width = _TAIL_CUTOFF * (math.sqrt(rate) + 1)
    counts = np.arange(
        max(0, math.floor(rate - half_width)), math.ceil(rate + half_width)
    )
    # P(k) = P(k - 1) * rate / k. Work in log space to avoid underflow at large rates.
    log_weights = np.append(0, np.cumsum(np.log(rate / counts[1:])))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], shares, "right")]


def _copy_counts(rates: pa.Array, shares: pa.Array) -> pa.Array:
    rates = rates.to_numpy()
    shares = shares.to_numpy()
    counts = np.zeros(len(rates), np.int64)
    for rate in np.unique(rates):
        counts[rates == rate] = poisson_quantiles(rate, shares[rates == rate])
    return pa.array(counts)


def _source() -> Column:
    return fill_null(F.col("source").cast("string"), "").alias("source")


def _compute_sampling_rates(
    documents: DataFrame, weights: Mapping[str, float] | None, epochs: float
) -> DataFrame:
    """Compute the expected copies per document needed to give each ``source`` its target share of characters."""
    source_weight = (
        F.lit(1.0)
        if weights is None
        else F.try_element_at(
            nested_literal(dict(weights), "map<string,double>"), "source"
        )
    )
    sources = (
        documents.groupBy(_source())
        .agg(F.sum(F.length("text")).alias("size"))
        .where("size > 0")
    )
    sources = sources.withColumn("weight", fill_null(source_weight, 0.0))
    sources, num_sources, total_chars, total_weight = store_with_metrics(
        sources, F.count("*"), F.sum("size"), F.sum("weight")
    )
    chars_per_weight = epochs * total_chars / total_weight if total_weight else 0.0
    rate = F.col("weight") * chars_per_weight / F.col("size")
    return broadcast_if_small(sources.select("source", rate.alias("rate")), num_sources)


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each ``source`` has an expected share of characters proportional to its weight.

    The expected output size is ``epochs`` times the input size. Without ``weights``, all sources are weighted
    equally. Otherwise, unlisted sources are dropped and weights are normalized over the sources present. A null
    source is treated as ''. Null texts count as empty, and sources with no characters are dropped.

    Returns one row per copy, with all input columns, a zero-based ``copy`` index and a ``shuffle_key``; these two
    overwrite any columns of the same names. The result is sorted by that key in ascending order, within and across
    partitions. Random draws for counts and order depend only on ``seed``, ``doc_id`` and ``text``, so duplicate
    rows get equal counts, and reruns and task retries produce the same output. Texts are never truncated, and
    empty input produces an empty result.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    # Alias the input columns instead of wrapping them: Spark cannot prune struct fields through two explodes.
    aliases = {f"column_{index}": name for index, name in enumerate(documents.columns)}
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    num_copies = F.arrow_udf(_copy_counts, "long").asNondeterministic()(
        "rate", deterministic_uniform("draw")
    )
    last_copy = F.col("copies") - 1
    resampled = (
        documents.select(_source(), sampling_hash, "*")
        .toDF("source", "draw", *aliases)
        .join(_compute_sampling_rates(documents, weights, epochs), "source")
        .withColumn("copies", num_copies)
        .where("copies > 0")
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_STEP)))
        )
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    "step", F.least(F.col("step") + _COPIES_PER_STEP - 1, last_copy)
                )
            ),
        )
        .select(
            *aliases,
            "copy",
            F.shiftrightunsigned(F.xxhash64("draw", "copy"), 2).alias("key"),
        )
    )
    # Keys are uniform, so equal-width ranges balance the partitions without the sampling pass of a global sort.
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    shuffled = resampled.repartitionById(
        num_partitions, F.expr(f"int(key div {2**62 // num_partitions + 1})")
    ).sortWithinPartitions("key")
    row = F.struct(*(F.col(alias).alias(name) for alias, name in aliases.items()))
    return unwrap_row(shuffled.withColumn("row", row), copy="copy", shuffle_key="key")
