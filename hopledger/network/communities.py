"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain, then each community is contracted
to one node and the process repeats. Scheduling and tie-breaking use key hashes, so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.amounts import sum_or_zero
from hopledger.network.graph import (
    Network,
    degrees,
    relabel_endpoints,
    with_group_summary,
)
from hopledger.plans.nodes import get_own_nodes
from hopledger.session import (
    checkpoint_and_count,
    cut_lineage,
    store_with_metrics,
    written_out,
)

MIN_MODULARITY_GAIN = 0.005

# One in this many nodes is skipped in each sweep, so that neighbours do not oscillate between communities.
_SKIP_MOVE_MODULUS = 3


def _run_local_moves(
    network: Network, links: DataFrame, members: DataFrame, total_degree: int, turn: int
) -> DataFrame:
    """Move nodes to their best ``group`` in one parallel sweep. ``volume`` is a node's part of ``total_degree``."""
    neighbour_groups = links.join(
        network.per_node(members.selectExpr("node AS dst", "group")), "dst"
    )
    candidates = members.selectExpr("node", "group", "0L AS weight").union(
        neighbour_groups.select("src", "group", "weight")
    )
    group_stats = members.groupBy("group").agg(
        F.sum("volume").alias("group_volume"), F.min("seed").alias("group_seed")
    )

    is_current_group = F.col("group") == F.col("home")
    volume_without_node = F.col("group_volume") - F.when(
        is_current_group, F.col("volume")
    ).otherwise(0)
    gain = F.col("weight") - F.col("volume") * (volume_without_node / total_degree)
    is_skipped = F.pmod("seed", F.lit(_SKIP_MOVE_MODULUS)) == turn % _SKIP_MOVE_MODULUS
    return (
        candidates.groupBy("node", "group")
        .agg(F.sum("weight").alias("weight"))
        .join(network.per_node(members.withColumnRenamed("group", "home")), "node")
        .where(is_current_group | ~is_skipped)
        .join(network.per_node(group_stats), "group")
        .groupBy("node", "volume", "seed")
        .agg(
            F.max_by(
                "group", F.struct(gain, is_current_group, "group_seed", "group")
            ).alias("group")
        )
    )


def _contract_graph(
    network: Network, links: DataFrame, members: DataFrame, total_degree: int
) -> tuple[DataFrame, DataFrame, float]:
    """Contract each group to one node, and return the new links, the new nodes and the grouping's modularity."""
    cut_links = relabel_endpoints(
        links, network.per_node(members.select("node", "group"))
    ).where("src <> dst")
    links, cut_weight = store_with_metrics(
        cut_links.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
        sum_or_zero("weight"),
    )
    nodes = members.groupBy(F.col("group").alias("node")).agg(
        F.sum("volume").alias("volume"), F.xxhash64(F.min("seed")).alias("seed")
    )
    nodes, expected_internal_fraction = store_with_metrics(
        nodes, sum_or_zero(F.pow(F.col("volume") / total_degree, 2))
    )
    return links, nodes, 1 - cut_weight / total_degree - expected_internal_fraction


def run_louvain(
    network: Network, links: DataFrame, linked_nodes: DataFrame, total_degree: int
) -> DataFrame:
    """Assign each linked node a ``group``, adding levels until the gain falls below ``MIN_MODULARITY_GAIN``."""
    links = links.withColumn("weight", F.lit(1))
    nodes = linked_nodes.selectExpr(
        "node", "neighbours AS volume", "xxhash64(pub_key) AS seed"
    )
    assignments = linked_nodes.selectExpr("node", "node AS group")
    modularity, gain = -1.0, 1.0
    while total_degree and gain >= MIN_MODULARITY_GAIN:
        members = nodes.withColumn("group", F.col("node"))
        members = cut_lineage(
            _run_local_moves(network, links, members, total_degree, turn=0)
        )
        members = written_out(
            _run_local_moves(network, links, members, total_degree, turn=1)
        )
        links, nodes, new_modularity = _contract_graph(
            network, links, members, total_degree
        )
        gain = new_modularity - modularity
        if gain > 0:
            modularity = new_modularity
            group_mapping = network.per_node(
                members.selectExpr("node AS group", "group AS merged")
            )
            assignments = assignments.join(group_mapping, "group").selectExpr(
                "node", "merged AS group"
            )
    return cut_lineage(assignments)


def detect_communities(edge_snapshot: DataFrame, node_snapshot: DataFrame) -> DataFrame:
    """Assign each linked node to a community labelled by its smallest public key, excluding our own nodes.

    Our channels are excluded so that the result shows which communities they could bridge.
    """
    own_nodes = get_own_nodes(node_snapshot)
    for endpoint_col in ("node1_pub", "node2_pub"):
        edge_snapshot = edge_snapshot.join(
            own_nodes.toDF(endpoint_col), endpoint_col, "left_anti"
        )
    network = Network.of(edge_snapshot, node_snapshot)
    links, total_degree = checkpoint_and_count(network.links())
    linked_nodes = cut_lineage(network.with_keys(degrees(links), "inner"))
    members = linked_nodes.join(
        run_louvain(network, links, linked_nodes, total_degree), "node"
    )
    return with_group_summary(members, "community").select(
        "pub_key", "neighbours", "community", "community_size"
    )
