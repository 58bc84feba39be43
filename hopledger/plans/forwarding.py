"""Inbound and outbound forwarding totals per channel, peer and tag.

Each aggregation scans the forwards once and pre-aggregates to at most two rows per channel before any
join. Amounts and fees are reported in sat, rounded down once per result row. ``fee_out`` is the fees a
group earned; ``fee_in`` is the fees its inbound traffic earned on other channels.

These functions count each forward once per side. See ``joined_totals`` for variants that match the
results of a plain join with the event histories.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.amounts import sum_msat, to_sat, sum_or_zero
from hopledger.functions.columns import fill_null
from hopledger.functions.times import Instant, in_time_range
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.selection import Ids, filter_by_ids
from hopledger.plans.channels import get_channel_peers, with_peer
from hopledger.plans.nodes import get_current_aliases

MEASURES = ("amount_in", "fee_in", "count_in", "amount_out", "fee_out", "count_out")


def explode_sides(forwards: DataFrame) -> DataFrame:
    """Explode each forward into incoming and outgoing rows, adding ``chan_id``, ``is_out`` and ``amount_msat``."""

    def build_side_struct(direction: str) -> Column:
        return F.struct(
            F.col(f"{direction}_channel_id").alias("chan_id"),
            F.lit(direction == "outgoing").alias("is_out"),
            F.col(f"{direction}_amount_msat").alias("amount_msat"),
        )

    return forwards.select(
        "*",
        F.inline(F.array(build_side_struct("incoming"), build_side_struct("outgoing"))),
    )


def aggregate_by_side(
    forwards: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    chan_ids: Ids | None = None,
) -> DataFrame:
    """Return exact ``amount_msat``, ``fee_msat`` and ``forward_count`` totals per ``chan_id`` and ``is_out``."""
    if isinstance(chan_ids, Collection):
        # Filter before exploding: only predicates on the source columns are pushed down to the scan.
        ids = list(chan_ids)
        forwards = forwards.where(
            F.col("incoming_channel_id").isin(ids)
            | F.col("outgoing_channel_id").isin(ids)
        )
    totals = (
        explode_sides(forwards.where(in_time_range("ts", start, end)))
        .groupBy("chan_id", "is_out")
        .agg(
            sum_msat("amount_msat").alias("amount_msat"),
            sum_msat("fee_msat").alias("fee_msat"),
            F.count("*").alias("forward_count"),
        )
    )
    return filter_by_ids(totals, "chan_id", chan_ids)


def measures_in_msat() -> list[Column]:
    """Return aggregate expressions that pivot per-side totals into the six ``MEASURES``, still in msat."""
    source_cols = {"amount": "amount_msat", "fee": "fee_msat", "count": "forward_count"}
    return [
        sum_or_zero(source_col, side_filter).alias(f"{measure}_{side}")
        for side, side_filter in (("in", ~F.col("is_out")), ("out", F.col("is_out")))
        for measure, source_col in source_cols.items()
    ]


def measures_in_sat() -> list[Column]:
    """Return the six ``MEASURES`` with amounts and fees converted from msat to sat."""
    return [
        F.col(name) if name.startswith("count") else to_sat(name).alias(name)
        for name in MEASURES
    ]


def collect_channel_ids(condition: Column | None = None) -> Column:
    """Collect a group's distinct channel ids into an array in ascending order."""
    return F.sort_array(
        F.collect_set(
            "chan_id" if condition is None else F.when(condition, F.col("chan_id"))
        )
    )


def aggregate_by_channel(
    forwards: DataFrame,
    channel_event: DataFrame,
    node_event: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    chan_ids: Ids | None = None,
) -> DataFrame:
    """Return totals per channel with its current peer (null if unknown) and that peer's current alias."""
    return (
        aggregate_by_side(forwards, start, end, chan_ids)
        .groupBy("chan_id")
        .agg(*measures_in_msat())
        .join(get_channel_peers(channel_event), "chan_id", "left")
        .join(allow_skew_join(get_current_aliases(node_event)), "pub_key", "left")
        .select(
            "chan_id",
            "pub_key",
            fill_null("alias", "").alias("alias"),
            *measures_in_sat(),
        )
    )


def aggregate_by_peer(
    forwards: DataFrame,
    channel_event: DataFrame,
    node_event: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    pub_keys: Ids | None = None,
) -> DataFrame:
    """Return totals per peer with its current alias and used channels. Unknown channels map to peer ''."""
    side_totals = with_peer(
        aggregate_by_side(forwards, start, end), get_channel_peers(channel_event)
    )
    return (
        filter_by_ids(side_totals, "pub_key", pub_keys)
        .groupBy("pub_key")
        .agg(collect_channel_ids().alias("chan_ids"), *measures_in_msat())
        .join(get_current_aliases(node_event), "pub_key", "left")
        .select(
            "pub_key",
            fill_null("alias", "").alias("alias"),
            "chan_ids",
            *measures_in_sat(),
        )
    )


def get_channel_tags(channel_snapshot: DataFrame) -> DataFrame:
    """Return distinct ``(tag, chan_id)`` pairs, excluding empty tags and channels without an id."""
    pairs = channel_snapshot.select(F.explode("tags").alias("tag"), "chan_id")
    return pairs.where((F.col("tag") != "") & (F.col("chan_id") != 0)).distinct()


def aggregate_by_tag(
    forwards: DataFrame,
    channel_snapshot: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    tags: Ids | None = None,
) -> DataFrame:
    """Return totals per tag with all its channels, used or not. A channel counts in full towards each of its tags."""
    return (
        filter_by_ids(get_channel_tags(channel_snapshot), "tag", tags)
        .join(aggregate_by_side(forwards, start, end), "chan_id", "left")
        .groupBy("tag")
        .agg(collect_channel_ids().alias("chan_ids"), *measures_in_msat())
        .select("tag", "chan_ids", *measures_in_sat())
    )
