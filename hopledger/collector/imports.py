"""Startup imports that backfill missing history from the node's snapshots.

Each import diffs a snapshot against its table and appends the difference atomically. Imports are
therefore idempotent, and an interrupted run is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.announcements import (
    ANNOUNCEMENT_COLUMNS,
    with_canonical_announcement,
)
from hopledger.functions.channel_keys import normalize_channel_point, is_channel_point
from hopledger.operators.changes import diff_against_history
from hopledger.operators.picks import get_latest_per_key
from hopledger.operators.selection import (
    prepare_join_keys,
    filter_by_ids,
    with_membership,
)
from hopledger.operators.small import coalesce_if_small
from hopledger.plans import channels
from hopledger.plans.nodes import get_own_nodes
from hopledger.schemas import POLICY_KEY, POLICY_SETTINGS, SNAPSHOT_SCHEMAS
from hopledger.session import run_concurrently, checkpoint_and_count, cut_lineage
from hopledger.sources import messages
from hopledger.sources.data_folder import DataFolder
from hopledger.sources.table import Table
from hopledger.sources.warehouse import (
    IMPORTED,
    Warehouse,
    append_history,
    to_quarantine_records,
)


def _append(table: Table, df: DataFrame, *sort_columns: str) -> DataFrame:
    label = table.new_label("import")
    # A unique row id lets the sort distribute identical rows across tasks, avoiding skew.
    df, row_count = checkpoint_and_count(
        df.withColumns(
            {"origin": F.lit(IMPORTED), "copy": F.monotonically_increasing_id()}
        )
    )
    if row_count:
        append_history(
            table,
            coalesce_if_small(table.padded(df), row_count),
            [*sort_columns, "copy"],
            label,
        )
    return table.added_by(label)


def import_channel_lists(
    warehouse: Warehouse, channel_snapshot_df: DataFrame
) -> DataFrame:
    """Append and return the snapshot's channel events that are missing from the history, opens before closes."""
    join_keys = ["event_type", "chan_point"]
    existing_keys_df = channels.filter_open_close_events(
        warehouse.channel_event.read()
    ).select(*join_keys)
    missing_df = messages.snapshot_to_channel_events(channel_snapshot_df).join(
        prepare_join_keys(existing_keys_df), join_keys, "left_anti"
    )
    return _append(warehouse.channel_event, missing_df, *join_keys)


def import_node_info(
    warehouse: Warehouse, node_snapshot_df: DataFrame, channel_events_df: DataFrame
) -> DataFrame:
    """Append and return new or changed announcements for the nodes in the channel history."""
    peers_df = channels.get_channel_pub_keys(channel_events_df)
    announcements_df = messages.snapshot_to_announcements(
        filter_by_ids(node_snapshot_df, "pub_key", peers_df)
    )
    history_df = with_canonical_announcement(warehouse.node_event.read())
    # The diff reads its input twice, so materialize our peers to avoid rescanning the whole network.
    changed_df = diff_against_history(
        cut_lineage(announcements_df), history_df, ["pub_key"], ANNOUNCEMENT_COLUMNS
    )
    return _append(warehouse.node_event, changed_df, "pub_key")


def import_routing_policies(
    warehouse: Warehouse,
    channel_snapshot_df: DataFrame,
    node_snapshot_df: DataFrame,
    edge_snapshot_df: DataFrame,
) -> DataFrame:
    """Append and return new or changed policies for both directions of our open channels.

    Edges with a malformed channel point are quarantined.
    """
    edges_df = filter_by_ids(
        edge_snapshot_df,
        "channel_id",
        channel_snapshot_df.where("NOT is_closed").select("chan_id"),
    )
    # Materialize our edges: they are read three times and are a small subset of the network.
    edges_df = cut_lineage(edges_df)
    is_valid = is_channel_point("chan_point")
    quarantine_table = warehouse.quarantine("edge_snapshot")
    malformed_df = to_quarantine_records(
        edges_df.where(~is_valid), "malformed channel point"
    ).subtract(quarantine_table.read())
    malformed_df, malformed_count = checkpoint_and_count(malformed_df)
    if malformed_count:
        quarantine_table.append(malformed_df, quarantine_table.new_label("import"))

    policies_df = messages.explode_directed_policies(
        edges_df.where(is_valid).withColumn(
            "chan_point", normalize_channel_point("chan_point")
        )
    )
    changed_df = diff_against_history(
        policies_df, warehouse.routing_policy.read(), POLICY_KEY, POLICY_SETTINGS
    )
    flagged_df = with_membership(
        changed_df, "announcing_pub_key", get_own_nodes(node_snapshot_df), "outbound"
    )
    return _append(warehouse.routing_policy, flagged_df, *POLICY_KEY)


def bootstrap(
    warehouse: Warehouse, source: DataFolder, label: str | None = None
) -> DataFrame:
    """Run the three imports, initialize the known peers and open channels, and return one row per appended row.

    The open channels table is written last, under ``label``, so it serves as the completion marker.
    """
    channel_snapshot_df, node_snapshot_df, edge_snapshot_df = (
        source.read(name) for name in SNAPSHOT_SCHEMAS
    )

    def import_channels_and_nodes() -> tuple[DataFrame, DataFrame, DataFrame]:
        events_df = import_channel_lists(warehouse, channel_snapshot_df)
        # Downstream steps only need the latest event per type, channel and peer.
        history_df = coalesce_if_small(warehouse.channel_event.read().drop("payload"))
        history_df = coalesce_if_small(
            *checkpoint_and_count(
                get_latest_per_key(history_df, ["event_type", "chan_point", "pub_key"])
            )
        )
        nodes_df, _ = run_concurrently(
            warehouse.spark,
            lambda: import_node_info(warehouse, node_snapshot_df, history_df),
            lambda: warehouse.known_peers.replace(
                channels.get_channel_pub_keys(
                    channels.filter_open_close_events(history_df)
                )
            ),
        )
        return events_df, nodes_df, history_df

    (events_df, nodes_df, history_df), policies_df = run_concurrently(
        warehouse.spark,
        import_channels_and_nodes,
        lambda: import_routing_policies(
            warehouse, channel_snapshot_df, node_snapshot_df, edge_snapshot_df
        ),
    )
    warehouse.open_channels.replace(channels.open_channels(history_df), label)

    def select_with_table_name(
        table_name: str, df: DataFrame, *columns: str
    ) -> DataFrame:
        return df.selectExpr(f"'{table_name}' AS table_name", "ts", *columns)

    return (
        select_with_table_name(
            "channel_event", events_df, "pub_key", "chan_id", "chan_point", "event_type"
        )
        .unionByName(
            select_with_table_name("node_event", nodes_df, "pub_key"),
            allowMissingColumns=True,
        )
        .unionByName(
            select_with_table_name(
                "routing_policy",
                policies_df,
                "announcing_pub_key AS pub_key",
                "chan_id",
                "chan_point",
            ),
            allowMissingColumns=True,
        )
    )
