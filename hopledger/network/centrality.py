"""Node centrality measures: PageRank and core number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopledger.functions.amounts import ratio, sum_or_zero
from hopledger.functions.columns import fill_null
from hopledger.network.components import label_connected_components
from hopledger.network.graph import (
    Graph,
    Network,
    degrees,
    enabled_arcs,
    relabel_endpoints,
)
from hopledger.network.iteration import sending_along
from hopledger.operators.joins import allow_skew_join
from hopledger.session import cut_lineage, store_with_metrics, written_out


def page_rank(
    network: Network, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute capacity-weighted PageRank over the enabled arcs. Scores sum to 1.

    The score of a dangling node (no outgoing capacity) is redistributed uniformly across all nodes.
    """
    capacities = network.numbered(
        enabled_arcs(network.edge_snapshot).select("src", "dst", "capacity")
    )
    weights = (
        capacities.where("capacity > 0")
        .groupBy("src", "dst")
        .agg(F.sum("capacity").alias("weight"))
    )
    out_weights = weights.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transitions = weights.join(allow_skew_join(out_weights), "src").select(
        "src", "dst", ratio("weight", "outgoing").alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming arcs in the result.
    arcs = cut_lineage(
        transitions.union(network.nodes.selectExpr("node", "node", "0D"))
    )

    num_nodes = max(network.size, 1)
    dst_node = F.col("dst").alias("node")
    incoming_score = F.sum(F.col("score") * F.col("share") * damping).alias("score")
    scores = network.nodes.select("node", F.lit(1 / num_nodes).alias("score"))
    with sending_along(arcs, network.size) as send:
        for _ in range(iterations):
            contributions, propagated_mass = store_with_metrics(
                send(scores).groupBy(dst_node).agg(incoming_score), sum_or_zero("score")
            )
            # Redistribute the remaining mass (teleportation and dangling nodes) uniformly.
            scores = contributions.withColumn(
                "score", F.col("score") + (1 - propagated_mass) / num_nodes
            )
    return network.with_keys(scores).select("pub_key", "score")


def _induce_subgraph(network: Network, links: DataFrame, nodes: DataFrame) -> DataFrame:
    return relabel_endpoints(
        links, network.per_node(nodes.selectExpr("node", "node AS same"))
    )


def _prune_to_two_core(network: Network, links: DataFrame) -> DataFrame:
    """Return the links of the 2-core. A chain ending in a leaf is pruned in one iteration, regardless of length."""
    while True:
        nodes, has_leaves = store_with_metrics(
            degrees(links), F.bool_or(F.col("neighbours") == 1)
        )
        if not has_leaves:
            return links
        low_degree_graph = Graph(nodes.where("neighbours <= 2"), network.size)
        chains = label_connected_components(
            low_degree_graph, _induce_subgraph(network, links, low_degree_graph.nodes)
        )
        leaf_chains = chains.join(
            network.per_node(nodes.where("neighbours = 1")), "node"
        ).select("group")
        pruned_nodes = chains.join(network.per_node(leaf_chains), "group", "left_semi")
        links = written_out(
            _induce_subgraph(
                network,
                links,
                nodes.join(network.per_node(pruned_nodes), "node", "left_anti"),
            )
        )


def core_numbers(network: Network) -> DataFrame:
    """Compute each node's core number: the largest k for which it is in a subgraph of minimum degree k.

    Linked nodes outside the 2-core have core number 1. Nodes in the 2-core start from their degree. Whenever a
    neighbour's estimate drops, they lower their own to the h-index of their neighbours' estimates (Montresor et
    al., Distributed k-Core Decomposition). Neighbour counts are pre-aggregated by estimate: m links allow fewer
    than 2 * sqrt(m) distinct estimates, which bounds the window size even for high-degree nodes.
    """
    all_links = cut_lineage(network.links())
    links = _prune_to_two_core(network, all_links)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("src").orderBy(F.desc("estimate"))
    )
    candidate_exprs = (
        F.col("src").alias("node"),
        F.least("estimate", cumulative_count).alias("option"),
    )
    new_estimate = F.least(F.max("option"), F.max("estimate"))
    update_exprs = (
        new_estimate.alias("estimate"),
        (new_estimate < F.max("estimate")).alias("is_changed"),
    )

    estimates = degrees(links).selectExpr(
        "node", "neighbours AS estimate", "true AS is_changed"
    )
    has_changed = True
    with sending_along(links, network.size) as send:
        while has_changed:
            affected_nodes = (
                send(estimates.where("is_changed").select("node"))
                .selectExpr("dst AS node")
                .distinct()
            )
            neighbour_estimates = send(affected_nodes).join(
                network.per_node(estimates.selectExpr("node AS dst", "estimate")), "dst"
            )
            candidates = (
                neighbour_estimates.groupBy("src", "estimate")
                .count()
                .select(*candidate_exprs)
            )
            updated = (
                estimates.unionByName(candidates, allowMissingColumns=True)
                .groupBy("node")
                .agg(*update_exprs)
            )
            estimates, has_changed = store_with_metrics(
                updated, F.bool_or("is_changed"), store=written_out
            )
    degree = fill_null("neighbours", 0)
    core_number = F.coalesce("estimate", F.least(degree, F.lit(1))).cast("int")
    return network.with_keys(degrees(all_links).join(estimates, "node", "left")).select(
        "pub_key", degree.alias("neighbours"), core_number.alias("core_number")
    )
