"""Predict the probability that a forwarding attempt fails from its channels and amounts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopledger.functions.amounts import MILLION, ratio, sum_or_zero, int_div
from hopledger.functions.columns import fill_null
from hopledger.functions.times import NANOS_PER_SECOND, SECONDS_PER_DAY
from hopledger.models import training
from hopledger.plans.htlcs import filter_forwarding_events
from hopledger.schemas import ATTEMPT_KEY
from hopledger.session import cut_lineage

FEATURES = (
    "incoming_log_odds",
    "outgoing_log_odds",
    "size",
    "size_excess",
    "rate_excess",
)

_FOLDS = 7

# Additive smoothing: this pseudocount is added to both the failure and the success count of each channel.
_PRIOR_ATTEMPTS = 2

_CHANNEL_STAT_COLUMNS = ("failures", "settles", "settled_size", "settled_rate")


def extract_attempts(htlc_feed: DataFrame) -> DataFrame:
    """Return completed forwarding attempts with their ``failed`` label, start time, log amount and log fee rate."""

    def has_event(*kinds: str) -> Column:
        return F.bool_or(F.col("kind").isin(*kinds))

    incoming_msat = F.max("incoming_amt_msat")
    outgoing_msat = F.max("outgoing_amt_msat")
    offered_rate = F.greatest(
        ratio(incoming_msat - outgoing_msat, outgoing_msat) * MILLION, F.lit(0.0)
    )
    return (
        filter_forwarding_events(htlc_feed)
        .groupBy(*ATTEMPT_KEY)
        .agg(
            (~has_event("settle")).alias("failed"),
            F.min("timestamp_ns").alias("start_ns"),
            F.log1p(F.coalesce(outgoing_msat, incoming_msat, F.lit(0))).alias("size"),
            F.log1p(offered_rate).alias("rate"),
            (
                has_event("link_fail")
                | (has_event("offer") & has_event("settle", "forward_fail"))
            ).alias("has_ended"),
        )
        .where("has_ended")
    )


def _aggregate_channel_stats(attempts: DataFrame) -> DataFrame:
    """Aggregate attempt outcomes by ``side``, channel and ``fold``."""
    channel_attempts = attempts.unpivot(
        ["fold", "failed", "size", "rate"], list(ATTEMPT_KEY[::2]), "side", "chan_id"
    )
    is_settled = ~F.col("failed")
    return channel_attempts.groupBy("side", "chan_id", "fold").agg(
        F.count_if("failed").alias("failures"),
        F.count_if(is_settled).alias("settles"),
        sum_or_zero("size", is_settled).alias("settled_size"),
        sum_or_zero("rate", is_settled).alias("settled_rate"),
    )


def _with_features(
    df: DataFrame, channel_stats: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Join each attempt to the statistics of its incoming and outgoing channels, and derive the features."""
    for side in ("incoming", "outgoing"):
        channel_col = f"{side}_channel_id"
        side_stats = channel_stats.where(
            F.col("side") == channel_col
        ).withColumnRenamed("chan_id", channel_col)
        df = df.join(
            side_stats.select(
                channel_col,
                *extra_join_keys,
                F.struct(*_CHANNEL_STAT_COLUMNS).alias(side),
            ),
            [channel_col, *extra_join_keys],
            "left",
        )
        failures, settles = (
            fill_null(f"{side}.{name}", 0) + _PRIOR_ATTEMPTS
            for name in ("failures", "settles")
        )
        df = df.withColumn(f"{side}_log_odds", F.log(failures / settles))
    return df.withColumns(
        {
            f"{name}_excess": fill_null(
                F.col(name) - ratio(f"outgoing.settled_{name}", "outgoing.settles"), 0.0
            )
            for name in ("size", "rate")
        }
    )


def train(htlc_feed: DataFrame, path: str) -> None:
    """Train on all of ``htlc_feed`` and save the model under ``path``.

    Features use out-of-fold channel statistics, with folds assigned by day. Otherwise the outcomes
    of an attempt and its retries would leak into its own features.
    """
    epoch_day = int_div("start_ns", SECONDS_PER_DAY * NANOS_PER_SECOND)
    attempts = cut_lineage(
        extract_attempts(htlc_feed).withColumn("fold", epoch_day % _FOLDS)
    )
    fold_stats = cut_lineage(_aggregate_channel_stats(attempts))
    sum_exprs = {name: F.sum(name) for name in _CHANNEL_STAT_COLUMNS}
    channel_stats = fold_stats.groupBy("side", "chan_id").agg(
        *(expr.alias(name) for name, expr in sum_exprs.items())
    )
    channel_stats.write.parquet(f"{path}/channel_records")

    channel_window = Window.partitionBy("side", "chan_id")
    out_of_fold_stats = fold_stats.withColumns(
        {
            name: expr.over(channel_window) - F.col(name)
            for name, expr in sum_exprs.items()
        }
    )
    training.fit_classifier(
        _with_features(attempts, out_of_fold_stats, "fold"),
        FEATURES,
        "failed",
        path,
        shrinkage=0.001,
    )


def score(new_attempts: DataFrame, path: str) -> DataFrame:
    """Add ``p_fail`` using the model saved under ``path``. The attempts' own outcomes are not used."""
    channel_stats = new_attempts.sparkSession.read.parquet(f"{path}/channel_records")
    scored = training.with_probability(
        path, _with_features(new_attempts, channel_stats), "p_fail"
    )
    return scored.select(*new_attempts.columns, "p_fail")


def backtest(htlc_feed: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Train on events before ``cutoff`` (UTC), score attempts starting at or after it, and save a quality report."""
    cutoff_ns = (
        int(cutoff.replace(tzinfo=cutoff.tzinfo or timezone.utc).timestamp())
        * NANOS_PER_SECOND
    )
    train(htlc_feed.where(F.col("timestamp_ns") < cutoff_ns), path)
    test_df = extract_attempts(htlc_feed).where(F.col("start_ns") >= cutoff_ns)
    scored = cut_lineage(score(test_df, path).select(*ATTEMPT_KEY, "failed", "p_fail"))
    training.save_quality_report(
        training.evaluate_classifier(scored, "failed", "p_fail"), path
    )
    return scored
