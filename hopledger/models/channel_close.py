"""Predict the probability that an open channel closes soon from its recent traffic and outages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import fill_null
from hopledger.functions.times import hours_interval, instant, whole_days_between
from hopledger.models import training
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.picks import HISTORY_ORDER
from hopledger.plans.forwarding import explode_sides
from hopledger.schemas import ACTIVE, CLOSED, INACTIVE, OPEN
from hopledger.session import cut_lineage

HORIZON_DAYS = 60
LOOKBACK_DAYS = 60

FEATURES = ("log_uses", "log_idle_days", "log_outages", "is_down", "is_imported")

# Training snapshot offsets, in days before the latest time for which the label is fully observed.
_TRAINING_OFFSETS = (0, 15, 30)


def get_lookback_start(cutoff: datetime) -> datetime:
    """Return the start of the forwarding history needed for a backtest at ``cutoff``."""
    return cutoff - timedelta(
        days=HORIZON_DAYS + max(_TRAINING_OFFSETS) + LOOKBACK_DAYS
    )


def open_channels_at(
    channel_event: DataFrame, forwards: DataFrame, snapshot_times: list[datetime]
) -> DataFrame:
    """Build point-in-time features and the ``did_close`` label for channels open just before each snapshot time."""
    snapshot_ts = F.col("moment")
    event_type = F.col("event_type")
    exploded_times = F.explode(F.array(*map(instant, snapshot_times)))
    is_past = F.col("ts") < snapshot_ts
    in_lookback = is_past & (
        F.col("ts") >= snapshot_ts - hours_interval(24 * LOOKBACK_DAYS)
    )
    in_horizon = ~is_past & (
        F.col("ts") < snapshot_ts + hours_interval(24 * HORIZON_DAYS)
    )

    def get_latest_prior_event(*event_types: int) -> Column:
        event = F.struct(*HISTORY_ORDER, event_type, "chan_id", "imported")
        return F.max(F.when(is_past & event_type.isin(*event_types), event))

    channels = (
        channel_event.withColumn("moment", exploded_times)
        .groupBy("moment", "chan_point")
        .agg(
            get_latest_prior_event(OPEN, CLOSED).alias("state"),
            get_latest_prior_event(ACTIVE, INACTIVE).alias("link"),
            F.count_if(in_lookback & (event_type == INACTIVE)).alias("outages"),
            F.bool_or(in_horizon & (event_type == CLOSED)).alias("did_close"),
        )
        .where(F.col("state.event_type") == OPEN)
        .withColumn("chan_id", F.col("state.chan_id"))
    )
    start_ts = instant(min(snapshot_times) - timedelta(days=LOOKBACK_DAYS))
    end_ts = instant(max(snapshot_times))
    traffic = (
        explode_sides(forwards.where(F.col("ts").between(start_ts, end_ts)))
        .withColumn("moment", exploded_times)
        .where(in_lookback)
        .groupBy("moment", "chan_id")
        .agg(F.count("*").alias("uses"), F.max("ts").alias("last_use"))
    )
    idle_days = F.least(
        whole_days_between(F.greatest("last_use", "state.ts"), snapshot_ts),
        F.lit(LOOKBACK_DAYS),
    )
    return channels.join(
        allow_skew_join(traffic), ["moment", "chan_id"], "left"
    ).select(
        "chan_point",
        "chan_id",
        "did_close",
        F.log1p(fill_null("uses", 0)).alias("log_uses"),
        F.log1p(idle_days).alias("log_idle_days"),
        F.log1p("outages").alias("log_outages"),
        F.col("link.event_type").eqNullSafe(INACTIVE).alias("is_down"),
        F.col("state.imported").alias("is_imported"),
    )


def train(
    channel_event: DataFrame, forwards: DataFrame, cutoff: datetime, path: str
) -> None:
    """Train on snapshots whose prediction horizon ends by ``cutoff``, and save the model under ``path``."""
    snapshot_times = [
        cutoff - timedelta(days=HORIZON_DAYS + offset) for offset in _TRAINING_OFFSETS
    ]
    train_df = open_channels_at(
        channel_event.where(F.col("ts") < instant(cutoff)), forwards, snapshot_times
    )
    training.fit_classifier(train_df, FEATURES, "did_close", path, shrinkage=0.01)


def backtest(
    channel_event: DataFrame, forwards: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Train on data before ``cutoff`` (UTC), score the channels open at that time, and save a quality report."""
    train(channel_event, forwards, cutoff, path)
    predictions = training.with_probability(
        path, open_channels_at(channel_event, forwards, [cutoff]), "p_close"
    )
    scored = cut_lineage(
        predictions.select("chan_point", "chan_id", "did_close", "p_close")
    )
    training.save_quality_report(
        training.evaluate_classifier(scored, "did_close", "p_close"), path
    )
    return scored
