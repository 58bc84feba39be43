"""Node history queries: latest announcements, missing nodes and changes between announcements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.announcements import (
    ANNOUNCEMENT_COLUMNS,
    announcement_summary_columns,
    with_canonical_announcement,
)
from hopledger.functions.columns import array_subtract
from hopledger.operators.ordered import OrderedRows
from hopledger.operators.picks import HISTORY_ORDER, get_latest_per_key
from hopledger.operators.selection import with_membership
from hopledger.plans.channels import get_channel_pub_keys


def get_own_nodes(node_snapshot: DataFrame) -> DataFrame:
    """Return the ``pub_key`` of each of our own nodes."""
    return node_snapshot.where("is_own").select("pub_key")


def get_current_aliases(node_event: DataFrame) -> DataFrame:
    """Return the latest ``alias`` for each ``pub_key``."""
    return node_event.groupBy("pub_key").agg(
        F.max_by("alias", F.struct(*HISTORY_ORDER)).alias("alias")
    )


def get_latest_node_info(node_event: DataFrame) -> DataFrame:
    """Return each node's latest announcement, without forward-filling missing fields from earlier ones."""
    latest = get_latest_per_key(
        node_event.select("pub_key", *HISTORY_ORDER, *ANNOUNCEMENT_COLUMNS), ["pub_key"]
    )
    return with_canonical_announcement(latest).select(
        "pub_key", "ts", *announcement_summary_columns()
    )


def find_missing_nodes(
    channel_event: DataFrame, node_event: DataFrame, node_snapshot: DataFrame
) -> DataFrame:
    """Find peers with no stored announcement and flag those present in the snapshot."""
    missing = get_channel_pub_keys(channel_event).join(
        node_event.select("pub_key").distinct(), "pub_key", "left_anti"
    )
    return with_membership(
        missing, "pub_key", node_snapshot.select("pub_key"), "in_snapshot"
    )


def diff_announcement_lists(node_event: DataFrame) -> DataFrame:
    """Return the addresses and feature bits added or removed between each node's consecutive announcements."""
    list_fields = F.struct(
        F.col("node_addresses.addr").alias("addrs"),
        F.col("features.feature_bit").alias("bits"),
    )
    announcements = node_event.select(
        "pub_key", *HISTORY_ORDER, list_fields.alias("now")
    )
    with_previous = (
        OrderedRows.of(announcements, ["pub_key"], HISTORY_ORDER)
        .previous(was="now")
        .rows
    )
    return with_previous.where(F.col("was").isNotNull()).select(
        "seq",
        "pub_key",
        "ts",
        array_subtract("now.addrs", "was.addrs").alias("added_addrs"),
        array_subtract("was.addrs", "now.addrs").alias("removed_addrs"),
        array_subtract("now.bits", "was.bits").alias("added_bits"),
        array_subtract("was.bits", "now.bits").alias("removed_bits"),
    )
