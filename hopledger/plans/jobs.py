"""Batch report jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The forwarding aggregations can be filtered by an inclusive time range and by ``ids``.
Jobs that persist a table write it to ``output``, defaulting to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hopledger.functions.times import Instant
from hopledger.operators.selection import Ids
from hopledger.plans import (
    availability,
    capital,
    channels,
    dashboard,
    forwarding,
    htlcs,
    nodes,
    policies,
    sketches,
    traffic,
    wallet,
)
from hopledger.plans.daily_totals import DailyTotals
from hopledger.plans.dashboard import ForwardsRequest, GroupType
from hopledger.plans.joined_totals import JoinedTotals
from hopledger.session import new_scratch_path
from hopledger.sources.data_folder import DataFolder, load_tables

HISTORY_TABLES = ("channel_event", "node_event")
FORWARDING_TABLES = ("forwards", *HISTORY_TABLES)

# Default period for the channel request: 1 February to 1 June 2024, in epoch seconds.
CHANNEL_REQUEST_PERIOD = (1_706_745_600, 1_717_200_000)


def _load_forwards_and_tables(
    spark: SparkSession,
    data_dir: str,
    start: Instant | None,
    end: Instant | None,
    *table_names: str,
) -> list[DataFrame]:
    """Load the forwards in a time range using partition pruning, followed by the named tables in full."""
    source = DataFolder(spark, data_dir)
    return [source.read("forwards", start, end), *map(source.read, table_names)]


def agg_forwards_by_chan_id(
    spark: SparkSession,
    data_dir: str,
    start: Instant | None = None,
    end: Instant | None = None,
    ids: Ids | None = None,
) -> DataFrame:
    """Aggregate inbound and outbound amounts, fees and counts per channel, with history join fan-out.

    Totals are multiplied by the channel's event count, and rows repeat for each pair of the peer's aliases. Use
    ``forwards_by_channel_latest`` for accurate totals.
    """
    tables = _load_forwards_and_tables(spark, data_dir, start, end, *HISTORY_TABLES)
    return JoinedTotals.per_alias(*tables).by_channel(start, end, ids)


def agg_forwards_by_pub_key(
    spark: SparkSession,
    data_dir: str,
    start: Instant | None = None,
    end: Instant | None = None,
    ids: Ids | None = None,
) -> DataFrame:
    """Aggregate inbound and outbound amounts, fees and counts per peer, with history join fan-out.

    Totals are multiplied by channel event counts, and rows repeat for each pair of aliases. Use
    ``forwards_by_peer_latest`` for accurate totals.
    """
    tables = _load_forwards_and_tables(spark, data_dir, start, end, *HISTORY_TABLES)
    return JoinedTotals.per_alias(*tables).by_peer(start, end, ids)


def agg_forwards_by_chan_id_v1(
    spark: SparkSession,
    data_dir: str,
    start: Instant | None = None,
    end: Instant | None = None,
    ids: Ids | None = None,
) -> DataFrame:
    """Compute version 1 of the joined totals per channel, for comparison with legacy reports.

    Reports only the latest alias, but multiplies totals by the peer's announcement count.
    """
    tables = _load_forwards_and_tables(spark, data_dir, start, end, *HISTORY_TABLES)
    return JoinedTotals.per_announcement(*tables).by_channel(start, end, ids)


def agg_forwards_by_pub_key_v1(
    spark: SparkSession,
    data_dir: str,
    start: Instant | None = None,
    end: Instant | None = None,
    ids: Ids | None = None,
) -> DataFrame:
    """Compute version 1 of the joined totals per peer, for comparison with legacy reports.

    Reports only the latest alias, but multiplies totals by the peer's announcement count.
    """
    tables = _load_forwards_and_tables(spark, data_dir, start, end, *HISTORY_TABLES)
    return JoinedTotals.per_announcement(*tables).by_peer(start, end, ids)


def forward_sides_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per inbound or outbound group underlying the joined totals per channel.

    Useful for tracing duplicate rows and inflated totals.
    """
    return JoinedTotals.per_alias(
        *load_tables(spark, data_dir, *FORWARDING_TABLES)
    ).sides_by_channel()


def forward_sides_by_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per inbound or outbound group underlying the joined totals per peer.

    Unlike the combined rows, each side lists its own channels.
    """
    return JoinedTotals.per_alias(
        *load_tables(spark, data_dir, *FORWARDING_TABLES)
    ).sides_by_peer()


def forwards_by_channel_latest(
    spark: SparkSession,
    data_dir: str,
    start: Instant | None = None,
    end: Instant | None = None,
    ids: Ids | None = None,
) -> DataFrame:
    """Aggregate inbound and outbound volume and fees per channel, with the current peer and alias.

    Each forward is counted once per side, so prefer these totals for decision-making.
    """
    tables = _load_forwards_and_tables(spark, data_dir, start, end, *HISTORY_TABLES)
    return forwarding.aggregate_by_channel(*tables, start, end, ids)


def forwards_by_peer_latest(
    spark: SparkSession,
    data_dir: str,
    start: Instant | None = None,
    end: Instant | None = None,
    ids: Ids | None = None,
) -> DataFrame:
    """Aggregate inbound and outbound volume and fees per peer, with the channels used.

    Each forward is counted once per side. Channels without events are grouped under the empty key.
    """
    tables = _load_forwards_and_tables(spark, data_dir, start, end, *HISTORY_TABLES)
    return forwarding.aggregate_by_peer(*tables, start, end, ids)


def agg_forwards_by_tag(
    spark: SparkSession,
    data_dir: str,
    start: Instant | None = None,
    end: Instant | None = None,
    ids: Ids | None = None,
) -> DataFrame:
    """Aggregate inbound and outbound volume and fees per channel tag.

    Tags let the operator compare custom groups, such as exchanges and wallets.
    """
    tables = _load_forwards_and_tables(spark, data_dir, start, end, "channel_snapshot")
    return forwarding.aggregate_by_tag(*tables, start, end, ids)


def channel_forwards_request(
    spark: SparkSession, data_dir: str, period: tuple[int, int] = CHANNEL_REQUEST_PERIOD
) -> DataFrame:
    """Build the dashboard response for all open channels in the snapshot over one period.

    ``period`` is an inclusive range in epoch seconds. See ``dashboard.ForwardsRequest`` for other
    requests.
    """
    (snapshot,) = load_tables(spark, data_dir, "channel_snapshot")
    request = ForwardsRequest(
        GroupType.CHANNEL,
        *period,
        ids=snapshot.where("NOT is_closed").select("chan_id"),
    )
    return dashboard.aggregate_forwards(
        request,
        *_load_forwards_and_tables(
            spark, data_dir, *request.time_range(), *HISTORY_TABLES
        ),
    )


def peer_forwards_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard response for all peers with an open channel in the snapshot, over all stored forwards.

    Channels are nested in each row so that a page needs only one request.
    """
    *tables, snapshot = load_tables(
        spark, data_dir, *FORWARDING_TABLES, "channel_snapshot"
    )
    request = ForwardsRequest(
        GroupType.PEER, ids=snapshot.where("NOT is_closed").select("remote_pubkey")
    )
    return dashboard.aggregate_forwards(request, *tables, now=datetime.max)


def tag_forwards_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard response for all tags, over all stored forwards.

    Each row nests one numbered page of the tag's channels, with their peer, alias and other tags.
    """
    tables = load_tables(spark, data_dir, *FORWARDING_TABLES, "channel_snapshot")
    return dashboard.aggregate_forwards(
        ForwardsRequest(GroupType.TAG), *tables, now=datetime.max
    )


def forwarding_report(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Build the dashboard's per-peer bar chart data for the ``days`` days up to the latest forward.

    Includes the joined totals, a short label and the inbound and outbound percentages.
    """
    now = (
        DataFolder(spark, data_dir)
        .read_newest("forwards")
        .selectExpr("max(ts)")
        .first()[0]
        or datetime.max
    )
    tables = _load_forwards_and_tables(
        spark, data_dir, now - timedelta(days=days), now, *HISTORY_TABLES
    )
    return dashboard.build_forwarding_report(*tables, now, days)


def open_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels that are open according to the event history, each with its latest open event.

    Policy gossip is stored only for these channels.
    """
    return channels.open_channels(*load_tables(spark, data_dir, "channel_event"))


def known_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return our past and present peers, with their channel count and their first and last event.

    Node gossip is stored only for these peers and for our own nodes.
    """
    return channels.known_peers(*load_tables(spark, data_dir, "channel_event"))


def channel_pub_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node public key in the channel history.

    Announcements for these nodes are imported at startup.
    """
    return channels.get_channel_pub_keys(*load_tables(spark, data_dir, "channel_event"))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels whose state differs between the event history and the node's snapshot.

    Each row indicates an event that the collector missed or received out of order.
    """
    return channels.detect_snapshot_drift(
        *load_tables(spark, data_dir, "channel_event", "channel_snapshot")
    )


def channel_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when each channel became pending, open, closed and resolved, and the duration of each stage.

    Capital earns nothing while a channel waits to be confirmed or resolved.
    """
    return channels.compute_lifecycles(*load_tables(spark, data_dir, "channel_event"))


def channel_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract capacity, balances and close details from the JSON payload of each open or close event.

    Live and imported events nest these fields differently, so they are normalized for downstream queries.
    """
    return channels.extract_payload_fields(
        *load_tables(spark, data_dir, "channel_event")
    )


def decode_channel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each network channel's block, transaction and output, and its channel point in both encodings.

    This links a channel to the blockchain and to feed messages that identify it only by raw bytes.
    """
    return channels.decode_edge_keys(*load_tables(spark, data_dir, "edge_snapshot"))


def latest_node_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored node's latest announced alias, color, addresses and feature bits.

    Serves as the lookup table for peer names and addresses.
    """
    return nodes.get_latest_node_info(*load_tables(spark, data_dir, "node_event"))


def missing_node_pub_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peers that have no stored announcement and therefore no alias in reports.

    ``in_snapshot`` indicates whether an import could backfill the announcement.
    """
    return nodes.find_missing_nodes(
        *load_tables(spark, data_dir, "channel_event", "node_event", "node_snapshot")
    )


def node_list_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses and feature bits added or removed by each node announcement.

    Shows when a peer changed address or upgraded its software.
    """
    return nodes.diff_announcement_lists(*load_tables(spark, data_dir, "node_event"))


def latest_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fee policy for each side of each of our channels.

    Closed channels and disabled policies are included.
    """
    return policies.get_latest_policies(*load_tables(spark, data_dir, "routing_policy"))


def edge_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the network snapshot to one row per directed fee policy, flagging ours as outbound.

    Routes are priced per direction, so use this form to query fees.
    """
    return policies.get_edge_policies(
        *load_tables(spark, data_dir, "edge_snapshot", "node_snapshot")
    )


def policy_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the policy history as ``valid_from``/``valid_to`` periods (SCD Type 2), overwriting any existing table.

    Consecutive rows with identical settings are merged, so each period represents an actual policy change.
    """
    table = policies.policy_periods_table(
        spark, output or new_scratch_path(spark, "policy-periods")
    )
    table.replace(
        policies.build_policy_periods(*load_tables(spark, data_dir, "routing_policy"))
    )
    return table.read()


def channel_fee_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's current outbound and inbound fee rates, and the min, max and mean outbound rate.

    The mean is time-weighted, so short-lived rates have little effect on it.
    """
    return policies.compute_fee_ranges(*load_tables(spark, data_dir, "routing_policy"))


def forward_fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forward's fee with the fee expected under our policy at that time.

    Frequent ``under`` verdicts suggest that policy changes were stored late or not at all.
    """
    return policies.audit_fees(
        *load_tables(spark, data_dir, "forwards", "routing_policy")
    )


def fee_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a channel's outgoing traffic and fees in the week before and after each change to our fee rate.

    Shows whether the change paid off.
    """
    return policies.compute_fee_change_impact(
        *load_tables(spark, data_dir, "routing_policy", "forwards")
    )


def peer_fee_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark our fee rate to each peer against other nodes' rates to the same peer.

    Senders pick the cheapest route, so this shows where we are priced out or could charge more.
    """
    return policies.benchmark_fees(
        *load_tables(spark, data_dir, "edge_snapshot", "node_snapshot")
    )


def peer_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the capacity and the local and remote balances of each peer's open channels.

    We can send only the local balance and receive only the remote balance.
    """
    return capital.peer_capacity(
        *load_tables(spark, data_dir, "channel_snapshot", "node_snapshot")
    )


def channel_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's revenue, on-chain opening and closing costs, and annualized return.

    The return makes channels of different sizes and ages comparable.
    """
    return capital.compute_channel_profit(
        *load_tables(
            spark, data_dir, "channel_snapshot", "forwards", "tx_feed", "channel_event"
        )
    )


def idle_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open channels with no forwards in the last 30 days, along with their local balance.

    That balance could earn fees elsewhere.
    """
    return capital.find_idle_channels(
        *load_tables(spark, data_dir, "channel_event", "forwards", "channel_snapshot")
    )


def channel_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts each channel sent and received in rebalancing self-payments, and the cost of sending.

    This cost should be weighed against the fees earned by the rebalanced liquidity.
    """
    return capital.compute_rebalancing_totals(
        *load_tables(spark, data_dir, "htlc_feed")
    )


def channel_running_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and maximum drawdown of each channel's running balance from forwards.

    A channel whose capacity far exceeds that range holds unused capital.
    """
    return capital.compute_balance_ranges(*load_tables(spark, data_dir, "forwards"))


def channel_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's uptime, downtime, outage count and longest outage.

    A channel earns fees only while it is active.
    """
    return availability.channel_uptime(*load_tables(spark, data_dir, "channel_event"))


def peer_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which any of a peer's channels was down, with the number of channels affected.

    Simultaneous outages on several channels suggest a problem with the peer itself.
    """
    return availability.peer_outages(*load_tables(spark, data_dir, "channel_event"))


def wallet_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wallet's running balance, classifying each transaction as funding, closing or other.

    Transactions reported more than once are deduplicated.
    """
    return wallet.compute_running_balance(
        *load_tables(spark, data_dir, "tx_feed", "channel_snapshot")
    )


def wallet_address_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses paid by more than one wallet transaction.

    Address reuse makes those transactions publicly linkable on-chain.
    """
    return wallet.find_reused_addresses(*load_tables(spark, data_dir, "tx_feed"))


def refresh_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge the feed's unprocessed forwards into a table of totals per channel and day.

    Long-range charts can read this table instead of the raw forwards. Only affected days are written.
    """
    source = DataFolder(spark, data_dir)
    totals = DailyTotals(source, output or new_scratch_path(spark, "daily-totals"))
    totals.merge(source.read("forward_feed"))
    return totals.read()


def node_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the node's forward count, volume, fees and channels in use per day, per month and overall.

    ``fee_ppm`` is the average fee rate earned.
    """
    return traffic.compute_time_rollup(*load_tables(spark, data_dir, "forwards"))


def channel_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing seven-day outgoing totals and week-over-week fee growth per channel and day.

    A seven-day window smooths out differences between weekdays and weekends.
    """
    return traffic.compute_trailing_week(*load_tables(spark, data_dir, "forwards"))


def peer_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three outgoing peers by fee revenue for each incoming peer.

    Closing a channel also forfeits the fees its inbound traffic earns on other channels.
    """
    return traffic.get_top_destinations(
        *load_tables(spark, data_dir, "forwards", "channel_event")
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by fees earned, with their cumulative share of the total.

    ``is_core`` flags the top channels, which together generate 80 percent of the node's revenue.
    """
    return traffic.compute_revenue_concentration(
        *load_tables(spark, data_dir, "forwards")
    )


def channel_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into cohorts by opening month and report their performance by age in months.

    Shows whether channel selection is improving and how quickly activity declines.
    """
    return traffic.compute_cohorts(
        *load_tables(spark, data_dir, "channel_event", "forwards")
    )


def approx_forward_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each channel's outgoing amounts.

    Useful for setting the channel's minimum and maximum payment size.
    """
    return sketches.estimate_forward_sizes(*load_tables(spark, data_dir, "forwards"))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct (incoming, outgoing) channel pairs per day, per month and overall.

    Stores a small sketch per day, so longer periods can be derived without rescanning the forwards.
    """
    table = sketches.route_sketches_table(
        spark, output or new_scratch_path(spark, "route-sketches")
    )
    table.replace(
        sketches.build_daily_route_sketches(*load_tables(spark, data_dir, "forwards"))
    )
    return sketches.estimate_distinct_routes(table.read())


def htlc_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per forwarding attempt, with its outcome, amount and hold time.

    The feed reports the offer and the result as separate events, and either may be missing.
    """
    return htlcs.compute_attempt_outcomes(*load_tables(spark, data_dir, "htlc_feed"))


def htlc_channel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempt outcomes and the median and 95th percentile hold time per outgoing channel.

    Channels that often fail or hang make senders avoid our node.
    """
    return htlcs.compute_channel_quality(*load_tables(spark, data_dir, "htlc_feed"))


def htlc_missed_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the fees lost on attempts we rejected, per outgoing channel and failure reason.

    Retries of the same payment are deduplicated. Large losses from insufficient balance suggest rebalancing.
    """
    return htlcs.compute_missed_fees(*load_tables(spark, data_dir, "htlc_feed"))


def htlc_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of completed forwards that have a settle event in the HTLC feed.

    The feed can drop events, so this indicates how reliable its downstream reports are.
    """
    return htlcs.detect_feed_gaps(
        *load_tables(spark, data_dir, "forward_feed", "htlc_feed")
    )


def htlc_peak_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak count and amount (msat) of concurrent in-flight attempts per outgoing channel.

    A channel has a limited number of slots for pending attempts.
    """
    return htlcs.compute_peak_in_flight(*load_tables(spark, data_dir, "htlc_feed"))
