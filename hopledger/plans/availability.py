"""Uptime and outage reports for channels and peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.amounts import ratio, sum_or_zero
from hopledger.functions.times import micros_between
from hopledger.operators.changes import collapse_runs
from hopledger.operators.intervals import with_island
from hopledger.operators.picks import max_ts_subquery
from hopledger.plans.channels import get_latest_channel_states
from hopledger.schemas import ACTIVE, CLOSED, INACTIVE


def compute_state_intervals(channel_event: DataFrame) -> DataFrame:
    """Return the contiguous intervals during which each channel was active, inactive or closed.

    A channel's last interval ends at the latest event timestamp in the entire history.
    """
    events = channel_event.where(
        (F.col("chan_point") != "") & F.col("event_type").isin(CLOSED, ACTIVE, INACTIVE)
    )
    return collapse_runs(events, ["chan_point"], ["event_type"]).select(
        "chan_point",
        "event_type",
        F.col("valid_from").alias("start_ts"),
        F.coalesce("valid_to", max_ts_subquery(channel_event)).alias("end_ts"),
    )


def channel_uptime(channel_event: DataFrame) -> DataFrame:
    """Compute each channel's active and inactive time, outage count, longest outage and uptime ratio.

    Time before a channel's first active or inactive event and time after it closes are excluded.
    Consecutive inactive events count as one outage.
    """
    is_down = F.col("event_type") == INACTIVE
    return (
        compute_state_intervals(channel_event)
        .where(F.col("event_type") != CLOSED)
        .withColumn("length", micros_between("start_ts", "end_ts"))
        .groupBy("chan_point")
        .agg(
            sum_or_zero("length", ~is_down).alias("active_us"),
            sum_or_zero("length", is_down).alias("inactive_us"),
            F.count_if(is_down).alias("outages"),
            F.max(F.when(is_down, F.col("length")).otherwise(0)).alias(
                "longest_outage_us"
            ),
        )
        .withColumn(
            "uptime", ratio("active_us", F.col("active_us") + F.col("inactive_us"))
        )
    )


def peer_outages(channel_event: DataFrame) -> DataFrame:
    """Return the intervals when at least one of a peer's channels was down, with the number of affected channels."""
    is_outage = (F.col("event_type") == INACTIVE) & (
        F.col("start_ts") < F.col("end_ts")
    )
    peers = get_latest_channel_states(channel_event).select("chan_point", "pub_key")
    channel_outages = (
        compute_state_intervals(channel_event)
        .where(is_outage)
        .join(peers, "chan_point")
    )
    return (
        with_island(
            channel_outages,
            ["pub_key"],
            "start_ts",
            reach="end_ts",
            tiebreak=["chan_point"],
        )
        .groupBy("pub_key", "island")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.count_distinct("chan_point").alias("channels"),
        )
        .drop("island")
    )
