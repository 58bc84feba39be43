"""Job entry points for the statistics and models. Each takes a session and a data folder and returns a DataFrame.

Trained models are saved to the new directory ``output``, or by default to one under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hopledger.models import channel_close, forecast, htlc_failure, segments, statistics
from hopledger.session import new_scratch_path
from hopledger.sources.data_folder import DataFolder, load_tables

HTLC_CUTOFF = datetime(2024, 7, 25)
CLOSE_CUTOFF = datetime(2024, 5, 1)


def fee_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percent change in each channel's daily forwards for a one percent increase in our fee rate.

    An elasticity above -1 means that higher rates have earned more fee revenue.
    """
    return statistics.estimate_fee_elasticity(
        *load_tables(spark, data_dir, "routing_policy", "forwards")
    )


def unusual_channel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a channel's forward count is unusually high or low.

    The baseline uses medians so that one outlier cannot mask another.
    """
    return statistics.detect_outlier_days(*load_tables(spark, data_dir, "forwards"))


def channel_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of channels still open at each age in days.

    Channels that have not closed yet are right-censored. The survival curve shows how long a
    channel has to recover its cost.
    """
    return statistics.estimate_survival(*load_tables(spark, data_dir, "channel_event"))


def predict_htlc_failure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = HTLC_CUTOFF,
) -> DataFrame:
    """Train on the attempts before ``cutoff``, and predict the failure probability of each later attempt.

    The result includes the actual outcome, and the quality report is saved with the model.
    """
    path = output or new_scratch_path(spark, "htlc-failure")
    return htlc_failure.backtest(
        *load_tables(spark, data_dir, "htlc_feed"), cutoff, path
    )


def predict_channel_close(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CLOSE_CUTOFF,
) -> DataFrame:
    """Train on history before ``cutoff``, and predict the 60-day close probability of channels open at that time.

    Liquidity bought for a channel that is about to close is wasted. The result includes the actual
    outcome alongside the probability.
    """
    source = DataFolder(spark, data_dir)
    path = output or new_scratch_path(spark, "channel-close")
    forwards = source.read("forwards", channel_close.get_lookback_start(cutoff), cutoff)
    return channel_close.backtest(source.read("channel_event"), forwards, cutoff, path)


def forecast_channel_forwards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on all but the last seven days, and forecast each channel's outgoing forwards for those days.

    The result includes the actual count and the prior week's count as a baseline for evaluation.
    """
    return forecast.backtest(
        *load_tables(spark, data_dir, "forwards"),
        output or new_scratch_path(spark, "forecast"),
    )


def segment_channels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster channels into four segments by forward count, traffic direction and mean amount.

    Segments are a starting point for tags. The saved model can also assign segments to new channels.
    """
    return segments.segment_channels(
        *load_tables(spark, data_dir, "forwards"),
        output or new_scratch_path(spark, "segments"),
    )
