"""Rank candidate peers for opening a new channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopledger.network.graph import to_bidirectional_arcs
from hopledger.operators.selection import filter_by_ids, with_membership
from hopledger.plans.nodes import get_own_nodes
from hopledger.session import cut_lineage


def rank_peer_candidates(
    edge_snapshot: DataFrame, node_snapshot: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` candidates by the number of nodes a new channel would add to our two-hop neighbourhood."""
    links = cut_lineage(
        to_bidirectional_arcs(edge_snapshot)
        .groupBy("src", "dst")
        .agg(F.sum("capacity").alias("capacity"))
    )

    def expand_one_hop(keys: DataFrame) -> DataFrame:
        return cut_lineage(
            keys.union(filter_by_ids(links, "src", keys).select("dst")).distinct()
        )

    within_one_hop = expand_one_hop(get_own_nodes(node_snapshot))
    within_two_hops = expand_one_hop(within_one_hop)
    candidates = (
        with_membership(links, "dst", within_two_hops, "is_near")
        .groupBy(F.col("src").alias("pub_key"))
        .agg(
            F.count_if(~F.col("is_near")).alias("far_neighbours"),
            F.count("*").alias("neighbours"),
            F.sum("capacity").alias("capacity_sat"),
        )
        .join(within_one_hop, "pub_key", "left_anti")
    )
    sort_order = (F.desc("new_nodes"), F.desc("capacity_sat"), F.asc("pub_key"))
    top_candidates = (
        with_membership(candidates, "pub_key", within_two_hops, "is_near")
        .withColumn(
            "new_nodes", F.col("far_neighbours") + (~F.col("is_near")).cast("long")
        )
        .orderBy(*sort_order)
        .limit(top_n)
    )
    # An unpartitioned window is safe here: the input has at most ``top_n`` rows.
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_candidates.select(
        "pub_key", rank.alias("place"), "new_nodes", "neighbours", "capacity_sat"
    )
