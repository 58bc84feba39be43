"""Forwarding traffic metrics by time period and channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopledger.functions.amounts import (
    MILLION,
    sum_msat,
    ratio,
    safe_ratio,
    to_sat,
    sum_or_zero,
    to_decimal,
)
from hopledger.functions.columns import fill_null
from hopledger.functions.times import to_utc_date
from hopledger.operators.ordered import OrderedRows
from hopledger.plans.channels import get_channel_peers, with_peer
from hopledger.plans.forwarding import explode_sides
from hopledger.schemas import OPEN
from hopledger.session import cut_lineage


def _month_key(date_column: str) -> Column:
    return F.substring_index(F.col(date_column).cast("string"), "-", 2)


def rollup_by_period(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate on ``utc_date`` by day, by month and overall, keyed by ``grain`` and ``period_key``."""
    day = F.col("utc_date").cast("string")
    month = _month_key("utc_date")
    daily = df.groupBy(F.lit("day").alias("grain"), day.alias("period_key")).agg(
        *measures
    )
    monthly = df.groupBy(F.lit("month").alias("grain"), month.alias("period_key")).agg(
        *measures
    )
    overall = df.agg(
        F.lit("all").alias("grain"), F.lit("all").alias("period_key"), *measures
    )
    return daily.unionByName(monthly).unionByName(overall)


def _count_active_channels(forwards: DataFrame) -> DataFrame:
    """Return the exact distinct count of active ``channels`` per ``period_key``.

    Active days are encoded as a bitmask, so only one row per channel and month is shuffled.
    """
    day = to_utc_date("ts")
    monthly_bitmasks = cut_lineage(
        explode_sides(forwards)
        .groupBy("chan_id", F.trunc(day, "month").alias("month"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)
            ).alias("days")
        )
    )
    active_days = monthly_bitmasks.withColumn(
        "bit", F.expr("explode(sequence(0, 30))")
    ).where("getbit(days, bit) = 1")
    daily_counts = active_days.groupBy(
        F.date_add("month", "bit").alias("utc_date")
    ).count()
    return (
        daily_counts.select(F.col("utc_date").cast("string"), "count")
        .union(
            monthly_bitmasks.groupBy("month")
            .count()
            .select(_month_key("month"), "count")
        )
        .union(monthly_bitmasks.agg(F.lit("all"), F.count_distinct("chan_id")))
        .toDF("period_key", "channels")
    )


def compute_time_rollup(forwards: DataFrame) -> DataFrame:
    """Compute the node's daily, monthly and overall routing totals, with exact active channel counts."""
    daily = forwards.groupBy(to_utc_date("ts").alias("utc_date")).agg(
        F.count("*").alias("forward_count"),
        sum_msat("outgoing_amount_msat").alias("amount_msat"),
        sum_msat("fee_msat").alias("fee_msat"),
    )
    period_totals = rollup_by_period(
        daily, *(sum_or_zero(name).alias(name) for name in daily.columns[1:])
    )
    return period_totals.join(_count_active_channels(forwards), "period_key").select(
        "grain",
        "period_key",
        "forward_count",
        to_sat("amount_msat").alias("amount_sat"),
        to_sat("fee_msat").alias("fee_sat"),
        "channels",
        ratio(F.col("fee_msat") * MILLION, "amount_msat").alias("fee_ppm"),
    )


def aggregate_daily_outgoing(forwards: DataFrame) -> DataFrame:
    """Aggregate forwards into ``day_count`` and ``day_fee_msat`` per outgoing ``chan_id`` and ``utc_date``."""
    by_day = forwards.groupBy(
        F.col("outgoing_channel_id").alias("chan_id"),
        to_utc_date("ts").alias("utc_date"),
    )
    return by_day.agg(
        F.count("*").alias("day_count"), F.sum("fee_msat").alias("day_fee_msat")
    )


def build_channel_calendar(forwards: DataFrame) -> DataFrame:
    """Return ``aggregate_daily_outgoing`` with date gaps zero-filled between a channel's first and last forward.

    Each channel has one row per date regardless of volume, so windows over this table cannot be skewed.
    """
    next_date = F.lead("utc_date").over(
        Window.partitionBy("chan_id").orderBy("utc_date")
    )
    daily = aggregate_daily_outgoing(forwards).withColumn(
        "dates", fill_null(F.datediff(next_date, "utc_date"), 1)
    )
    offset = F.col("offset")
    return daily.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("dates") - 1))
    ).select(
        "chan_id",
        F.date_add("utc_date", offset).alias("utc_date"),
        *(
            F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
            for name in ("day_count", "day_fee_msat")
        ),
    )


def compute_trailing_week(forwards: DataFrame) -> DataFrame:
    """Compute rolling seven-day outbound totals and week-over-week fee growth per channel and date.

    Includes inactive dates between a channel's first and last forward. ``fee_growth`` is null when the
    prior week had no fees.
    """
    window = Window.partitionBy("chan_id").orderBy("utc_date")
    rolling = build_channel_calendar(forwards).select(
        "chan_id",
        "utc_date",
        "day_count",
        F.sum("day_count").over(window.rowsBetween(-6, 0)).alias("week_count"),
        F.sum("day_fee_msat").over(window.rowsBetween(-6, 0)).alias("week_fee_msat"),
        fill_null(F.sum("day_fee_msat").over(window.rowsBetween(-13, -7)), 0).alias(
            "prior_fee_msat"
        ),
    )
    return rolling.withColumn(
        "fee_growth",
        ratio(F.col("week_fee_msat") - F.col("prior_fee_msat"), "prior_fee_msat"),
    )


def get_top_destinations(
    forwards: DataFrame, channel_event: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` outgoing peers by fees earned for each incoming peer.

    ``fee_share`` is relative to all fees on the incoming peer's traffic. Unknown channels map to peer ''.
    """
    peers = get_channel_peers(channel_event)
    routes = forwards.groupBy("incoming_channel_id", "outgoing_channel_id").agg(
        F.count("*").alias("forward_count"),
        F.sum("outgoing_amount_msat").alias("amount_msat"),
        F.sum("fee_msat").alias("fee_msat"),
    )
    routes = with_peer(routes, peers, "incoming_channel_id", "from_pub_key")
    routes = with_peer(routes, peers, "outgoing_channel_id", "to_pub_key")
    measures = ("forward_count", "amount_msat", "fee_msat")
    peer_pairs = cut_lineage(
        routes.groupBy("from_pub_key", "to_pub_key").agg(
            *(F.sum(m).alias(m) for m in measures)
        )
    )
    fee_totals = peer_pairs.groupBy("from_pub_key").agg(
        F.sum("fee_msat").alias("all_fees")
    )
    # Spark applies this rank limit in every task before the shuffle, so even a hot key shuffles few rows.
    rank = F.row_number().over(
        Window.partitionBy("from_pub_key").orderBy(F.desc("fee_msat"), "to_pub_key")
    )
    return (
        peer_pairs.withColumn("place", rank)
        .where(F.col("place") <= top_n)
        .join(fee_totals, "from_pub_key")
        .select(
            "from_pub_key",
            "to_pub_key",
            "place",
            *measures,
            safe_ratio("fee_msat", "all_fees").alias("fee_share"),
        )
    )


def compute_revenue_concentration(
    forwards: DataFrame, core_percent: int = 80
) -> DataFrame:
    """Rank channels by fees and flag the smallest set that earns ``core_percent`` of the total as ``is_core``."""
    fees = (
        forwards.groupBy(F.col("outgoing_channel_id").alias("chan_id"))
        .agg(F.sum("fee_msat").alias("fee_msat"))
        .withColumn("descending_fee", -F.col("fee_msat"))
    )
    channels = OrderedRows.checkpointed(fees, [], ["descending_fee", "chan_id"])
    ranked = channels.running_sum(place=F.lit(1), cumulative_msat="fee_msat")
    preceding_fees = to_decimal(F.col("cumulative_msat") - F.col("fee_msat"))
    return ranked.rows.withColumn(
        "all_fees", channels.rows.agg(F.sum("fee_msat")).scalar()
    ).select(
        "chan_id",
        "fee_msat",
        "place",
        "cumulative_msat",
        safe_ratio("cumulative_msat", "all_fees").alias("cumulative_share"),
        (preceding_fees * 100 < to_decimal("all_fees") * core_percent).alias("is_core"),
    )


def compute_cohorts(channel_event: DataFrame, forwards: DataFrame) -> DataFrame:
    """Group channels into cohorts by opening month and compute their activity and fees at each age.

    Imported open events are excluded because they only carry the import time. Age is in calendar months, and
    each forward is attributed to its outgoing channel.
    """
    channel_cohorts = (
        channel_event.where(
            (F.col("event_type") == OPEN) & ~F.col("imported") & (F.col("chan_id") != 0)
        )
        .groupBy("chan_id")
        .agg(F.trunc(to_utc_date(F.min("ts")), "month").alias("cohort_month"))
    )
    cohort_sizes = channel_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    channel_months = forwards.groupBy(
        F.col("outgoing_channel_id").alias("chan_id"),
        F.trunc(to_utc_date("ts"), "month").alias("month"),
    ).agg(F.count("*").alias("forward_count"), F.sum("fee_msat").alias("fee_msat"))
    return (
        channel_months.join(channel_cohorts, "chan_id")
        .where(F.col("month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("age_months"),
        )
        .agg(
            F.count("*").alias("active_channels"),
            F.sum("forward_count").alias("forward_count"),
            F.sum("fee_msat").alias("fee_msat"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "age_months",
            "cohort_size",
            "active_channels",
            "forward_count",
            "fee_msat",
        )
        .withColumn("active_share", ratio("active_channels", "cohort_size"))
    )
