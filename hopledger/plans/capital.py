"""Channel capital metrics: allocation, profitability, rebalancing costs and balance ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.amounts import (
    sum_msat,
    percent,
    ratio,
    to_sat,
    sum_or_zero,
    int_div,
    to_decimal,
)
from hopledger.functions.channel_keys import funding_tx_hash
from hopledger.functions.columns import fill_null
from hopledger.functions.times import to_utc_date, hours_interval, whole_days_between
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.ordered import SLICE_COLUMN, OrderedRows
from hopledger.operators.picks import max_ts_subquery
from hopledger.plans.channels import (
    deduplicate_channel_snapshot,
    open_channels,
    get_snapshot_open_channels,
    filter_open_close_events,
)
from hopledger.plans.forwarding import explode_sides
from hopledger.plans.wallet import deduplicate_transactions
from hopledger.schemas import CLOSED, OPEN, RECEIVE, SEND

DAYS_PER_YEAR = 365


def peer_capacity(channel_snapshot: DataFrame, node_snapshot: DataFrame) -> DataFrame:
    """Return open capacity per peer, split into local (outbound) and remote (inbound) balances.

    Channels that also appear on the closed list are excluded. Percentages are relative to the sum of both
    balances, which is less than the capacity because of reserves and pending payments.
    """
    columns = (
        "channel_point",
        "is_closed",
        "remote_pubkey",
        "capacity",
        "local_balance",
        "remote_balance",
    )
    peers = (
        deduplicate_channel_snapshot(channel_snapshot.select(*columns))
        .where(~F.col("is_closed"))
        .groupBy(F.col("remote_pubkey").alias("pub_key"))
        .agg(
            F.count("*").alias("channels"),
            sum_or_zero("capacity").alias("capacity_sat"),
            sum_or_zero("local_balance").alias("local_sat"),
            sum_or_zero("remote_balance").alias("remote_sat"),
        )
        .withColumn("total_sat", F.col("local_sat") + F.col("remote_sat"))
    )
    return peers.join(
        node_snapshot.select("pub_key", "alias"), "pub_key", "left"
    ).select(
        "pub_key",
        fill_null("alias", "").alias("alias"),
        *peers.columns[1:],
        percent("local_sat", "total_sat").alias("local_pct"),
        percent("remote_sat", "total_sat").alias("remote_pct"),
    )


def _compute_onchain_costs(channels: DataFrame, tx_feed: DataFrame) -> DataFrame:
    """Return each channel point's closing transaction fee plus its share of the funding transaction fee."""
    fees = deduplicate_transactions(tx_feed, "total_fees").select(
        "tx_hash", "total_fees"
    )
    funding_txs = channels.select(
        "channel_point", funding_tx_hash("channel_point").alias("tx_hash")
    )
    fee_shares = (
        funding_txs.groupBy("tx_hash")
        .agg(F.count("*").alias("channels"))
        .join(fees, "tx_hash")
        .select("tx_hash", int_div("total_fees", F.col("channels")).alias("total_fees"))
    )
    closing_txs = channels.select(
        "channel_point", F.col("closing_tx_hash").alias("tx_hash")
    )
    costs = funding_txs.join(allow_skew_join(fee_shares), "tx_hash").unionByName(
        closing_txs.join(allow_skew_join(fees), "tx_hash")
    )
    return costs.groupBy("channel_point").agg(F.sum("total_fees").alias("cost_sat"))


def compute_channel_profit(
    channel_snapshot: DataFrame,
    forwards: DataFrame,
    tx_feed: DataFrame,
    channel_event: DataFrame,
) -> DataFrame:
    """Compute routing revenue, on-chain cost, profit and annualised return on capacity per snapshot channel.

    Fees are credited to the forward's outgoing channel. ``days_open`` counts calendar days from the first
    open through the last close, or through the latest forward if there is no close. ``apr`` is a fraction,
    not a percentage.
    """
    channels = deduplicate_channel_snapshot(
        channel_snapshot.select(
            "channel_point", "is_closed", "chan_id", "capacity", "closing_tx_hash"
        )
    )
    revenue = forwards.groupBy(F.col("outgoing_channel_id").alias("chan_id")).agg(
        to_sat(sum_msat("fee_msat")).alias("revenue_sat")
    )
    lifetimes = (
        filter_open_close_events(channel_event)
        .groupBy(F.col("chan_point").alias("channel_point"))
        .agg(
            F.min(F.when(F.col("event_type") == OPEN, F.col("ts"))).alias("opened"),
            F.max(F.when(F.col("event_type") == CLOSED, F.col("ts"))).alias("closed"),
        )
    )
    days_open = (
        F.datediff(
            to_utc_date(F.coalesce("closed", max_ts_subquery(forwards))),
            to_utc_date("opened"),
        )
        + 1
    )
    return (
        channels.join(
            _compute_onchain_costs(channels, tx_feed), "channel_point", "left"
        )
        .join(lifetimes, "channel_point", "left")
        .join(allow_skew_join(revenue), "chan_id", "left")
        .fillna(0, ["revenue_sat", "cost_sat"])
        .withColumn("profit_sat", F.col("revenue_sat") - F.col("cost_sat"))
        .withColumn("days_open", F.when(days_open < 1, 1).otherwise(days_open))
        .select(
            "channel_point",
            "chan_id",
            "capacity",
            "revenue_sat",
            "cost_sat",
            "profit_sat",
            "days_open",
        )
        .withColumn(
            "apr",
            ratio(
                to_decimal("profit_sat") * DAYS_PER_YEAR,
                to_decimal("capacity") * F.col("days_open"),
            ),
        )
    )


def find_idle_channels(
    channel_event: DataFrame,
    forwards: DataFrame,
    channel_snapshot: DataFrame,
    days: int = 30,
) -> DataFrame:
    """Return open channels older than ``days`` days with no forwards in that period, and their local balance.

    The latest forward's timestamp is used as the current time. ``idle_days`` counts from the channel's last
    forward, or from its opening if it has none. ``local_sat`` is null for channels missing from the
    snapshot's open list.
    """
    as_of_ts = max_ts_subquery(forwards)
    last_forwards = (
        explode_sides(forwards)
        .groupBy("chan_id")
        .agg(F.max("ts").alias("last_forward_ts"))
    )
    balances = get_snapshot_open_channels(channel_snapshot).select(
        F.col("channel_point").alias("chan_point"),
        F.col("local_balance").alias("local_sat"),
    )
    return (
        open_channels(channel_event)
        .join(allow_skew_join(last_forwards), "chan_id", "left")
        .where(
            F.greatest("ts", "last_forward_ts") < as_of_ts - hours_interval(24 * days)
        )
        .join(balances, "chan_point", "left")
        .withColumn(
            "idle_days",
            whole_days_between(F.coalesce("last_forward_ts", "ts"), as_of_ts),
        )
        .select(
            "chan_point",
            "chan_id",
            "pub_key",
            "last_forward_ts",
            "idle_days",
            "local_sat",
        )
    )


def compute_rebalancing_totals(htlc_feed: DataFrame) -> DataFrame:
    """Compute liquidity moved per channel by self-payments, attributing the cost to the sending channel.

    A self-payment is a settled send and a settled receive with the same preimage.
    """

    def earliest_leg(event_type: int, direction: str) -> Column:
        leg = F.struct(
            "timestamp_ns",
            f"{direction}_channel_id",
            fill_null(f"{direction}_amt_msat", 0).alias(f"{direction}_amount_msat"),
        )
        return F.min(F.when(F.col("event_type") == event_type, leg))

    self_payments = (
        htlc_feed.where((F.col("kind") == "settle") & (F.col("preimage") != ""))
        .groupBy("preimage")
        .agg(
            earliest_leg(SEND, "outgoing").alias("sent"),
            earliest_leg(RECEIVE, "incoming").alias("received"),
        )
        .dropna()
        .select("sent.*", "received.*")
        .drop("timestamp_ns")
    )
    is_out = F.col("is_out")
    return (
        explode_sides(self_payments)
        .groupBy("chan_id")
        .agg(
            F.count_if(is_out).alias("count_out"),
            sum_or_zero("amount_msat", is_out).alias("amount_out_msat"),
            sum_or_zero(
                F.col("outgoing_amount_msat") - F.col("incoming_amount_msat"), is_out
            ).alias("cost_msat"),
            F.count_if(~is_out).alias("count_in"),
            sum_or_zero("amount_msat", ~is_out).alias("amount_in_msat"),
        )
    )


def _compute_balance_deltas(forwards: DataFrame) -> DataFrame:
    """Return the local balance delta per forward and channel. A same-channel forward yields one net delta."""
    is_out = F.col("is_out")
    is_same_channel = F.col("incoming_channel_id") == F.col("outgoing_channel_id")
    received = F.when(
        is_same_channel | ~is_out, F.col("incoming_amount_msat")
    ).otherwise(0)
    sent = F.when(is_out, F.col("outgoing_amount_msat")).otherwise(0)
    return (
        explode_sides(forwards)
        .where(is_out | ~is_same_channel)
        .select("chan_id", "time_ns", (received - sent).alias("move"))
    )


def compute_balance_ranges(forwards: DataFrame) -> DataFrame:
    """Compute the range and maximum drawdown of each channel's running balance, starting from 0.

    Each slice of a channel's balance deltas is aggregated from a starting balance of 0. The results are then
    offset by the slice's actual starting balance, so the forwards are shuffled only once.
    """
    deltas = OrderedRows.of(_compute_balance_deltas(forwards), ["chan_id"], ["time_ns"])
    balance, zero = F.col("level"), F.lit(0)
    slice_stats = (
        deltas.sliced.withColumn("level", F.sum("move").over(deltas.so_far_in_slice))
        .withColumn("fall", F.max(balance).over(deltas.so_far_in_slice) - balance)
        .groupBy("chan_id", SLICE_COLUMN)
        .agg(
            F.count("*").alias("moves"),
            F.sum("move").alias("net"),
            F.min(F.struct(balance, "time_ns")).alias("low"),
            F.max(balance).alias("high"),
            F.max("fall").alias("fall"),
        )
    )
    offset = fill_null(F.sum("net").over(deltas.earlier_slices), 0)
    adjusted_stats = slice_stats.withColumns(
        {"low_level": F.col("low.level") + offset, "high": F.col("high") + offset}
    )
    previous_peak = F.greatest(F.max("high").over(deltas.earlier_slices), zero)
    negative_low = F.when(F.col("low_level") < 0, F.struct("low_level", "low.time_ns"))
    return (
        adjusted_stats.withColumn(
            "fall", F.greatest("fall", previous_peak - F.col("low_level"))
        )
        .groupBy("chan_id")
        .agg(
            F.sum("moves").alias("moves"),
            F.sum("net").alias("net_msat"),
            F.least(F.min("low_level"), zero).alias("low_msat"),
            F.greatest(F.max("high"), zero).alias("high_msat"),
            F.max("fall").alias("max_drain_msat"),
            F.min(negative_low)["time_ns"].alias("low_time_ns"),
        )
    )
