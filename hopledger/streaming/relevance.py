"""Filters that select the network gossip relevant to our nodes, peers and channels.

Relevance is evaluated as of each entry's arrival time, using the open/close events in the stored
channel history and in the channel feed. The result does not depend on the progress of any other job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.operators.asof import as_of_join
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.selection import filter_by_ids, with_membership
from hopledger.plans.channels import filter_open_close_events
from hopledger.schemas import OPEN, POLICY_KEY, POLICY_SETTINGS
from hopledger.session import checkpoint_and_count
from hopledger.sources import messages
from hopledger.sources.messages import FEED_ORDER

OPEN_CLOSE_SCHEMA = """
    ts timestamp_ntz, event_type smallint, chan_id bigint, chan_point string, pub_key string,
    seq bigint, feed_seq bigint"""
# Stored events have a null feed_seq, so on timestamp ties a live event sorts last and takes precedence.
OPEN_CLOSE_ORDER = ("ts", "feed_seq", "seq")

_OPEN_CLOSE_COLUMNS = ("ts", "event_type", "chan_id", "chan_point", "pub_key")


def get_stored_open_close_events(channel_event: DataFrame) -> DataFrame:
    """Return the open/close events from the stored channel history."""
    return filter_open_close_events(channel_event).selectExpr(
        *_OPEN_CLOSE_COLUMNS, "seq", "bigint(NULL) AS feed_seq"
    )


def get_live_open_close_events(channel_feed: DataFrame) -> DataFrame:
    """Return the open/close events parsed from channel lifecycle messages."""
    events = filter_open_close_events(messages.parse_channel_events(channel_feed))
    return events.selectExpr(*_OPEN_CLOSE_COLUMNS, "bigint(NULL) AS seq", "feed_seq")


def get_valid_policy_updates(graph_feed: DataFrame) -> DataFrame:
    """Return the gossip channel updates that have both a policy and a channel point."""
    updates = messages.parse_policy_updates(graph_feed).where(F.col("defect").isNull())
    return updates.select(*FEED_ORDER, *POLICY_KEY, "chan_point", *POLICY_SETTINGS)


def filter_by_tracked_nodes(
    updates: DataFrame, own_nodes: DataFrame, open_close_events: DataFrame
) -> DataFrame:
    """Filter to announcements from ``own_nodes``, stored peers, and new peers once their channel has opened."""
    is_live = F.col("feed_seq").isNotNull()
    peer_events = open_close_events.where(~is_live | (F.col("event_type") == OPEN))
    tracked_nodes = (
        own_nodes.unionByName(
            peer_events.select("pub_key", F.when(is_live, F.col("ts")).alias("ts")),
            allowMissingColumns=True,
        )
        .where(F.col("pub_key") != "")
        .groupBy("pub_key")
        .agg(
            F.bool_or(F.col("ts").isNull()).alias("always"), F.min("ts").alias("since")
        )
    )
    is_tracked = F.col("always") | (F.col("ts") >= F.col("since"))
    return (
        updates.join(allow_skew_join(tracked_nodes), "pub_key")
        .where(is_tracked)
        .select(*updates.columns)
    )


def filter_by_open_channels(
    updates: DataFrame,
    own_nodes: DataFrame,
    open_close_events: DataFrame,
    row_count: int,
) -> DataFrame:
    """Filter to policy updates for our channels that were open when the update arrived.

    ``outbound`` flags policies announced by one of ``own_nodes``. ``row_count`` is the combined row count of
    ``updates`` and ``open_close_events``, both of which are scanned several times.
    """
    history = open_close_events.select("chan_point", "event_type", *OPEN_CLOSE_ORDER)
    joined = as_of_join(
        updates,
        history,
        ["chan_point"],
        "event_type",
        [*OPEN_CLOSE_ORDER[1:], "feed_pos"],
        row_count,
    )
    relevant_updates = joined.where(F.col("event_type") == OPEN).drop("event_type")
    return with_membership(
        relevant_updates, "announcing_pub_key", own_nodes, "outbound"
    )


def get_relevant_node_updates(
    graph_feed: DataFrame,
    own_nodes: DataFrame,
    channel_event: DataFrame,
    channel_feed: DataFrame,
) -> DataFrame:
    """Parse the full feeds and apply ``filter_by_tracked_nodes``."""
    open_close_events = get_stored_open_close_events(channel_event).union(
        get_live_open_close_events(channel_feed)
    )
    return filter_by_tracked_nodes(
        messages.node_updates(graph_feed), own_nodes, open_close_events
    )


def get_relevant_policy_updates(
    graph_feed: DataFrame,
    own_nodes: DataFrame,
    channel_event: DataFrame,
    channel_feed: DataFrame,
) -> DataFrame:
    """Parse the full feeds and apply ``filter_by_open_channels``."""
    updates, update_count = checkpoint_and_count(get_valid_policy_updates(graph_feed))
    open_close_events = get_stored_open_close_events(channel_event).union(
        get_live_open_close_events(channel_feed)
    )
    open_close_events, event_count = checkpoint_and_count(
        filter_by_ids(open_close_events, "chan_point", updates.select("chan_point"))
    )
    return filter_by_open_channels(
        updates, own_nodes, open_close_events, update_count + event_count
    )
