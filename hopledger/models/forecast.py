"""Forecast each channel's outgoing forwards for the next seven days.

A single regression across all channels predicts the weekly total from the preceding weeks. That total
is then distributed over the days using the node's overall day-of-week seasonality.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopledger.functions.amounts import ratio
from hopledger.functions.columns import fill_null
from hopledger.models import training
from hopledger.plans.traffic import aggregate_daily_outgoing
from hopledger.session import cut_lineage

WEEK = 7

# Each feature is a trailing average of a channel's weekly forward count. Values are window lengths in weeks.
FEATURES = {"last_week": 1, "last_2_weeks": 2, "last_4_weeks": 4, "last_12_weeks": 12}


def _build_weekly_features(daily_counts: DataFrame, cutoff: date) -> DataFrame:
    """Build the ``label`` and features for each ``week`` after a channel's first, up to week 0 (from ``cutoff``)."""
    day_offset = F.datediff("utc_date", F.lit(cutoff))
    history = daily_counts.where(day_offset < 0)
    weekly_counts = history.groupBy(
        "chan_id", F.floor(day_offset / WEEK).alias("week")
    ).agg(F.sum("day_count").alias("label"))
    calendar = (
        history.groupBy("chan_id")
        .agg(F.min(day_offset).alias("first_day"))
        .withColumn(
            "week", F.explode(F.sequence(F.floor(F.col("first_day") / WEEK), F.lit(0)))
        )
    )
    age_in_weeks = F.col("week") - F.col("first_day") / WEEK
    channel_window = Window.partitionBy("chan_id").orderBy("week")

    def compute_trailing_average(num_weeks: int) -> Column:
        weeks_observed = F.greatest(F.least(age_in_weeks, F.lit(num_weeks)), F.lit(1))
        return (
            F.sum("label").over(channel_window.rowsBetween(-num_weeks, -1))
            / weeks_observed
        )

    feature_exprs = {
        name: compute_trailing_average(num_weeks)
        for name, num_weeks in FEATURES.items()
    }
    zero_filled = calendar.join(weekly_counts, ["chan_id", "week"], "left").fillna(
        0, ["label"]
    )
    return zero_filled.withColumns(feature_exprs).where(age_in_weeks > 0)


def train(daily_counts: DataFrame, cutoff: date, path: str) -> None:
    """Train on the ``aggregate_daily_outgoing`` rows before ``cutoff``, and save the model under ``path``."""
    history = daily_counts.where(F.col("utc_date") < F.lit(cutoff))
    weekday_counts = history.groupBy(F.weekday("utc_date").alias("weekday")).agg(
        F.sum("day_count").alias("forwards")
    )
    shares = weekday_counts.select(
        "weekday",
        ratio("forwards", history.agg(F.sum("day_count")).scalar()).alias("share"),
    )
    shares.write.parquet(f"{path}/weekday_shares")

    # The variance of a count grows with its mean. Without weights, a few high-volume channels would dominate the fit.
    train_df = (
        _build_weekly_features(daily_counts, cutoff)
        .where("week < 0")
        .withColumn("weight", 1 / (1 + F.col("last_4_weeks")))
    )
    regression = LinearRegression(
        fitIntercept=False, regParam=1e-3, weightCol="weight", solver="normal"
    )
    training.fit_and_save(regression, train_df, list(FEATURES), path)


def forecast(daily_counts: DataFrame, cutoff: date, path: str) -> DataFrame:
    """Return ``predicted_count`` for the seven days starting at ``cutoff``, for each channel with earlier traffic."""
    weekly_predictions = training.apply_saved_model(
        path, _build_weekly_features(daily_counts, cutoff).where("week = 0")
    )
    dates = F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(days=WEEK - 1)))
    daily_prediction = F.greatest(F.col("prediction"), F.lit(0.0)) * fill_null(
        "share", 0.0
    )
    return (
        weekly_predictions.select(
            "chan_id", "prediction", F.explode(dates).alias("utc_date")
        )
        .withColumn("weekday", F.weekday("utc_date"))
        .join(
            daily_counts.sparkSession.read.parquet(f"{path}/weekday_shares"),
            "weekday",
            "left",
        )
        .select("chan_id", "utc_date", daily_prediction.alias("predicted_count"))
    )


def backtest(forwards: DataFrame, path: str) -> DataFrame:
    """Hold out and forecast the last seven days, and report MSE against a seasonal naive (prior week) baseline."""
    daily_counts = cut_lineage(aggregate_daily_outgoing(forwards).drop("day_fee_msat"))
    cutoff = (
        daily_counts.agg(F.max("utc_date")).first()[0] or date.today()
    ) - timedelta(days=WEEK - 1)
    train(daily_counts, cutoff, path)

    join_keys = ["chan_id", "utc_date"]
    recent = daily_counts.where(
        F.col("utc_date") >= F.lit(cutoff - timedelta(days=WEEK))
    )
    scored = cut_lineage(
        forecast(daily_counts, cutoff, path)
        .join(recent.toDF(*join_keys, "actual_count"), join_keys, "left")
        .join(
            recent.withColumn("utc_date", F.date_add("utc_date", WEEK)).toDF(
                *join_keys, "baseline_count"
            ),
            join_keys,
            "left",
        )
        .select(*join_keys, "actual_count", "baseline_count", "predicted_count")
        .fillna(0, ["actual_count", "baseline_count"])
    )
    actual = F.col("actual_count")
    mse, baseline_mse = (
        F.avg((F.col(name) - actual) ** 2)
        for name in ("predicted_count", "baseline_count")
    )
    metrics = (
        mse.alias("mse"),
        baseline_mse.alias("baseline_mse"),
        ratio(mse, baseline_mse).alias("error_ratio"),
    )
    training.save_quality_report(scored.agg(*metrics), path)
    return scored
