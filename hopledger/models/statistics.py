"""Channel statistics: fee elasticity, outlier detection and survival analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopledger.functions.times import to_utc_date, whole_days_between
from hopledger.operators.joins import force_skew_join, allow_skew_join
from hopledger.operators.picks import HISTORY_ORDER, max_ts_subquery
from hopledger.plans.traffic import build_channel_calendar
from hopledger.schemas import CLOSED, OPEN

MIN_DAYS = 14

# Coefficients smaller than this are noise from floating-point arithmetic.
EPSILON = 1e-6

# Scale factor from median absolute deviation (MAD) to standard deviation for normally distributed values.
MAD_TO_STDDEV = 1.4826


def estimate_fee_elasticity(
    routing_policy: DataFrame, forwards: DataFrame
) -> DataFrame:
    """Fit a per-channel OLS regression of log(1 + daily forwards) on log(1 + our start-of-day fee rate).

    Days without an enabled policy are skipped. A channel needs at least ``MIN_DAYS`` days and two distinct rates.
    """
    first_full_day = F.date_add(
        to_utc_date(F.col("ts") - F.expr("INTERVAL 1 MICROSECOND")), 1
    )
    policies = (
        routing_policy.where("outbound")
        .groupBy("chan_id", first_full_day.alias("utc_date"))
        .agg(
            F.max_by(
                F.struct("disabled", "fee_rate_mill_msat"), F.struct(*HISTORY_ORDER)
            ).alias("policy")
        )
    )
    # Forward-fill the policy. A channel has at most two rows per date, and the range frame includes both.
    effective_policy = F.last("policy", ignorenulls=True).over(
        Window.partitionBy("chan_id").orderBy("utc_date")
    )
    channel_days = (
        build_channel_calendar(forwards)
        .unionByName(policies, allowMissingColumns=True)
        .withColumn("policy", effective_policy)
        .where(F.col("day_count").isNotNull() & ~F.col("policy.disabled"))
    )
    rate = F.col("policy.fee_rate_mill_msat")
    x, y = F.log1p(rate), F.log1p("day_count")

    def zero_if_negligible(coefficient: Column) -> Column:
        return F.when(F.abs(coefficient) < EPSILON, 0.0).otherwise(coefficient)

    regressions = channel_days.groupBy("chan_id").agg(
        F.count("*").cast("int").alias("days_used"),
        zero_if_negligible(F.regr_slope(y, x)).alias("elasticity"),
        zero_if_negligible(F.regr_intercept(y, x)).alias("intercept"),
        (F.min(rate) < F.max(rate)).alias("rate_varies"),
    )
    return regressions.where(
        (F.col("days_used") >= MIN_DAYS) & F.col("rate_varies")
    ).drop("rate_varies")


def detect_outlier_days(forwards: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return the days on which a channel's forward count has an absolute robust z-score above ``threshold``."""
    channel_window = Window.partitionBy("chan_id")
    deviation = F.col("day_count") - F.col("median_count")
    return (
        build_channel_calendar(forwards)
        .withColumns(
            {
                "median_count": F.median("day_count").over(channel_window),
                "days": F.count("*").over(channel_window),
            }
        )
        .where(F.col("days") >= MIN_DAYS)
        .withColumn("mad", F.median(F.abs(deviation)).over(channel_window))
        .withColumn(
            "score", deviation / F.greatest(F.lit(1.0), F.col("mad") * MAD_TO_STDDEV)
        )
        .where(F.abs("score") > threshold)
        .select("chan_id", "utc_date", "day_count", "median_count", "mad", "score")
    )


def estimate_survival(channel_event: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction of channels still open at each age in days.

    Only live events are used, as imported ones lack accurate timestamps. Channels that have not closed
    are right-censored at the latest live event.
    """
    live_events = channel_event.where(~F.col("imported"))
    open_events = live_events.where(
        (F.col("event_type") == OPEN) & (F.col("chan_point") != "")
    )
    open_times = open_events.groupBy("chan_point").agg(F.min("ts").alias("opened"))
    close_times = (
        force_skew_join(
            live_events.where(F.col("event_type") == CLOSED).join(
                allow_skew_join(open_times), "chan_point"
            )
        )
        .where(F.col("ts") >= F.col("opened"))
        .groupBy("chan_point")
        .agg(F.min("ts").alias("closed"))
    )
    age_days = whole_days_between(
        "opened", F.coalesce("closed", max_ts_subquery(live_events))
    )
    lifetimes = open_times.join(close_times, "chan_point", "left").withColumn(
        "age_days", age_days
    )
    counts_by_age = lifetimes.groupBy("age_days").agg(
        F.count("closed").alias("closed_count"), F.count("*").alias("ended")
    )
    # Unpartitioned windows are safe here: there is one row per age in days, regardless of the channel count.
    age_asc_window = Window.orderBy("age_days")
    age_desc_window = Window.orderBy(F.desc("age_days"))
    return counts_by_age.withColumn(
        "at_risk", F.sum("ended").over(age_desc_window)
    ).select(
        "age_days",
        "at_risk",
        "closed_count",
        (F.col("ended") - F.col("closed_count")).alias("censored_count"),
        F.product((F.col("at_risk") - F.col("closed_count")) / F.col("at_risk"))
        .over(age_asc_window)
        .alias("survival"),
    )
