"""Graph model of the channel network: nodes with numeric IDs, undirected links and directed arcs."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.amounts import MSAT_PER_SAT, routing_fee
from hopledger.network.iteration import broadcast_if_small
from hopledger.operators.joins import allow_skew_join
from hopledger.session import checkpoint_and_count
from hopledger.sources.messages import explode_directed_policies

# Default payment amount for pricing routes: 100,000 sat.
STANDARD_PAYMENT_MSAT = 100_000_000


def to_bidirectional_arcs(edge_snapshot: DataFrame) -> DataFrame:
    """Expand each edge into one arc per direction, with ``src`` and ``dst`` public keys and its capacity."""
    arcs = (
        F.struct(F.col(a).alias("src"), F.col(b).alias("dst"))
        for a, b in permutations(("node1_pub", "node2_pub"))
    )
    return edge_snapshot.select(F.inline(F.array(*arcs)), "capacity")


def enabled_arcs(edge_snapshot: DataFrame) -> DataFrame:
    """Return the enabled policies as arcs between public keys. ``width_msat`` is the largest payment each allows."""
    htlc_limit = F.when(F.col("max_htlc_msat") > 0, F.col("max_htlc_msat"))
    return (
        explode_directed_policies(edge_snapshot)
        .where(~F.col("disabled"))
        .withColumnsRenamed({"announcing_pub_key": "src", "to_pub_key": "dst"})
        .withColumn("width_msat", F.least(F.col("capacity") * MSAT_PER_SAT, htlc_limit))
    )


def priced_arcs(edge_snapshot: DataFrame, amount_msat: int) -> DataFrame:
    """Return the enabled arcs that can carry ``amount_msat``, with the routing fee as ``fee_msat``."""
    amount = F.lit(amount_msat)
    usable_arcs = enabled_arcs(edge_snapshot).where(
        amount.between(F.col("min_htlc"), F.col("width_msat"))
    )
    return usable_arcs.withColumn("fee_msat", routing_fee(amount))


def relabel_endpoints(
    arcs: DataFrame, id_mapping: DataFrame, how: str = "inner"
) -> DataFrame:
    """Replace ``src`` and ``dst`` using a two-column lookup table of old and new IDs.

    Arcs with an unmatched endpoint are dropped. With ``how="left"``, that endpoint is left unchanged instead.
    """
    for side in ("src", "dst"):
        new_id: Column = F.col("_name") if how == "inner" else F.coalesce("_name", side)
        arcs = (
            arcs.join(id_mapping.toDF(side, "_name"), side, how)
            .withColumn(side, new_id)
            .select(*arcs.columns)
        )
    return arcs


@dataclass(frozen=True)
class Graph:
    """A graph's nodes, each with a numeric ``node`` ID, and their count."""

    nodes: DataFrame
    size: int

    def per_node(self, df: DataFrame) -> DataFrame:
        """Prepare a narrow DataFrame with at most one row per node for a join, broadcasting it if small."""
        return broadcast_if_small(df, self.size)


@dataclass(frozen=True)
class Network(Graph):
    """Graph of all public keys in the node and edge snapshots, with columns ``node``, ``pub_key`` and ``is_own``.

    Algorithms shuffle the 8-byte ``node`` ID instead of the 66-character key. IDs are assigned in
    key order, so the node with the smallest ID in a set also has the smallest key.
    """

    edge_snapshot: DataFrame

    @classmethod
    def of(cls, edge_snapshot: DataFrame, node_snapshot: DataFrame) -> Network:
        """Build a network from edge and node snapshots, assigning an ID to each node."""
        endpoints = to_bidirectional_arcs(edge_snapshot).select("src", F.lit(False))
        pub_keys = node_snapshot.select("pub_key", "is_own").union(endpoints)
        ordered = (
            pub_keys.groupBy("pub_key")
            .agg(F.bool_or("is_own").alias("is_own"))
            .orderBy("pub_key")
        )
        return cls(
            *checkpoint_and_count(
                ordered.withColumn("node", F.monotonically_increasing_id())
            ),
            edge_snapshot,
        )

    def numbered(self, arcs: DataFrame) -> DataFrame:
        """Replace the public keys in ``src`` and ``dst`` with node IDs."""
        return relabel_endpoints(arcs, self.nodes.select("pub_key", "node"))

    def links(self) -> DataFrame:
        """Return each pair of adjacent nodes once per direction, regardless of edge policies."""
        return self.numbered(
            to_bidirectional_arcs(self.edge_snapshot).select("src", "dst")
        ).distinct()

    def arcs(self) -> DataFrame:
        """Return the distinct ``(src, dst)`` node pairs with an enabled policy in that direction."""
        return self.numbered(
            enabled_arcs(self.edge_snapshot).select("src", "dst")
        ).distinct()

    def starting_at_own(self, label: Column) -> DataFrame:
        """Return the initial labels for a search: ``label`` for our own nodes, null for all others."""
        return self.nodes.select("node", F.when(F.col("is_own"), label).alias("label"))

    def with_keys(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the nodes and their public keys to ``df``, keeping unmatched nodes by default."""
        return self.nodes.join(df, "node", how)


def degrees(links: DataFrame) -> DataFrame:
    """Count the ``neighbours`` of each ``node`` that has at least one link."""
    return links.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("neighbours")
    )


def with_group_summary(members: DataFrame, name: str, *aggs: Column) -> DataFrame:
    """Add each ``group``'s smallest key as ``name``, its size as ``<name>_size``, and any ``aggs`` to its members."""
    summary = members.groupBy("group").agg(
        F.min("pub_key").alias(name), F.count("*").alias(f"{name}_size"), *aggs
    )
    return members.join(allow_skew_join(summary), "group")
