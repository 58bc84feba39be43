"""Connected and strongly connected components of the channel network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.network.graph import (
    Graph,
    Network,
    relabel_endpoints,
    with_group_summary,
)
from hopledger.network.iteration import run_bellman_ford
from hopledger.session import checkpoint_and_count, cut_lineage, written_out


def _contract_arcs(network: Graph, arcs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the distinct arcs between different groups. Nodes without a group keep their own ID."""
    return written_out(
        relabel_endpoints(arcs, network.per_node(groups), "left")
        .where("src <> dst")
        .distinct()
    )


def _regrouped(network: Graph, members: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply ``merges`` to the group assignments in ``members``. Both inputs map ``node`` to ``group``."""
    merged = members.join(
        network.per_node(merges.toDF("group", "merged")), "group", "left"
    )
    return merged.select("node", F.coalesce("merged", "group").alias("group"))


def label_connected_components(network: Graph, links: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``group`` that identifies its connected component.

    Each iteration merges every node into the minimum-hash node within two hops, then contracts the graph.
    This removes a constant fraction of the nodes regardless of topology, so even long chains converge
    in O(log n) iterations (Boegeholz et al., In-database connected component analysis).
    """
    links, merges = cut_lineage(links), []
    while not links.isEmpty():
        min_hash_group = F.min_by(
            "group", F.xxhash64(F.lit(len(merges)), "group")
        ).alias("group")
        one_hop = (
            links.selectExpr("src AS node", "explode(array(src, dst)) AS group")
            .groupBy("node")
            .agg(min_hash_group)
        )
        labeled_links = links.join(
            network.per_node(one_hop.withColumnRenamed("node", "src")), "src"
        )
        two_hop = labeled_links.selectExpr("explode(array(src, dst)) AS node", "group")
        merges.append(cut_lineage(two_hop.groupBy("node").agg(min_hash_group)))
        links = _contract_arcs(network, links, merges[-1])
    groups, *earlier_levels = reversed(
        [network.nodes.select("node", F.col("node").alias("group")), *merges]
    )
    for members in earlier_levels:
        groups = _regrouped(network, members, groups)
    return cut_lineage(groups)


def _split_by_reachability(
    network: Network, arcs: DataFrame, salt: int
) -> tuple[DataFrame, DataFrame]:
    """Run one forward-backward pass. Return the members of the strong components found and the remaining arcs.

    Each node is labeled with its minimum-hash ancestor and its minimum-hash descendant. If they are
    the same node, it belongs to that node's component. Nodes that differ in either label cannot
    share a component, so the arcs between them are dropped.
    """
    # Run both searches in the same supersteps by adding a reversed copy of the graph with negative node IDs.
    search_arcs = arcs.union(arcs.select(F.bitwise_not("dst"), F.bitwise_not("src")))
    original_id = F.greatest("node", F.bitwise_not("node"))
    endpoints = cut_lineage(
        search_arcs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    )
    seeds = endpoints.withColumn(
        "label",
        F.struct(F.xxhash64(F.lit(salt), original_id), original_id.alias("node")),
    )
    labels = written_out(
        run_bellman_ford(seeds, search_arcs, F.col("label"))
        .groupBy(original_id.alias("node"))
        .agg(
            F.max_by("label.node", "node").alias("ancestor"),
            F.min_by("label.node", "node").alias("descendant"),
        )
    )
    unassigned = network.per_node(labels.where("ancestor <> descendant"))
    remaining = arcs.join(unassigned.withColumnRenamed("node", "src"), "src").join(
        unassigned.withColumnRenamed("node", "dst"), ["dst", "ancestor", "descendant"]
    )
    return labels.where("ancestor = descendant").select(
        "node", "ancestor"
    ), written_out(remaining.select("src", "dst"))


def _trim_sources_and_sinks(network: Network, arcs: DataFrame) -> DataFrame:
    """Keep only the arcs between nodes that have both incoming and outgoing arcs."""
    endpoints = arcs.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
    internal = (
        endpoints.groupBy("node")
        .agg((F.min("leaves") < F.max("leaves")).alias("has_both"))
        .where("has_both")
    )
    return relabel_endpoints(
        arcs, network.per_node(internal.selectExpr("node", "node AS same"))
    )


def label_strong_components(network: Network, arcs: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``group`` that identifies its strongly connected component.

    Most channels are bidirectional, so their endpoints are merged first. Only the few one-way arcs
    between the resulting groups need a directed search.
    """
    arcs = cut_lineage(arcs)
    bidirectional_arcs = arcs.join(
        arcs.selectExpr("dst AS src", "src AS dst"), ["src", "dst"], "left_semi"
    )
    groups = label_connected_components(network, bidirectional_arcs)
    arcs, arc_count = checkpoint_and_count(
        _trim_sources_and_sinks(network, _contract_arcs(network, arcs, groups))
    )
    while arc_count:
        merges, remaining = _split_by_reachability(network, arcs, salt=arc_count)
        groups = cut_lineage(_regrouped(network, groups, merges))
        arcs, arc_count = checkpoint_and_count(
            _trim_sources_and_sinks(network, remaining)
        )
    return groups


def connected_components(network: Network) -> DataFrame:
    """Return each node's connected component, identified by its smallest key, and whether it has one of our nodes."""
    members = network.with_keys(label_connected_components(network, network.links()))
    enriched = with_group_summary(
        members, "component", F.bool_or("is_own").alias("has_own")
    )
    return enriched.select("pub_key", "component", "component_size", "has_own")


def routable_components(network: Network) -> DataFrame:
    """Return each node's strong component (nodes that can all pay each other), identified by its smallest key."""
    members = network.with_keys(label_strong_components(network, network.arcs()))
    return with_group_summary(members, "component").select(
        "pub_key", "component", "component_size"
    )
