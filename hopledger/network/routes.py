"""Shortest, cheapest and widest routes from our nodes to all others, with no hop limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.network.graph import (
    STANDARD_PAYMENT_MSAT,
    Network,
    enabled_arcs,
    priced_arcs,
)
from hopledger.network.iteration import run_bellman_ford
from hopledger.operators.joins import allow_skew_join
from hopledger.session import cut_lineage

_UNLIMITED = 2**63 - 1


def find_shortest_routes(network: Network) -> DataFrame:
    """Return each node's minimum hop count from our nodes over enabled arcs, and its predecessor.

    Ties between predecessors go to the smallest key. Both values are null for unreachable nodes.
    """
    arcs = cut_lineage(network.arcs())
    distances = run_bellman_ford(
        network.starting_at_own(F.lit(0)), arcs, F.col("label") + 1
    )
    src_distances = network.with_keys(distances, "inner").withColumnRenamed(
        "node", "src"
    )
    predecessors = (
        arcs.join(allow_skew_join(src_distances), "src")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.min_by("pub_key", F.struct("label", "src")).alias("previous"))
    )
    return (
        network.with_keys(distances)
        .join(predecessors, "node", "left")
        .select(
            "pub_key",
            F.col("label").alias("hops"),
            F.when(~F.col("is_own"), F.col("previous")).alias("previous_pub_key"),
        )
    )


def find_cheapest_routes(
    network: Network, amount_msat: int = STANDARD_PAYMENT_MSAT
) -> DataFrame:
    """Return the minimum fee to pay each reachable node, and the minimum hop count at that fee.

    Every hop is priced for the same amount. The first hop is free because it uses our own channel.
    """
    arc_fees = network.numbered(
        priced_arcs(network.edge_snapshot, amount_msat).select("src", "dst", "fee_msat")
    )
    arcs = arc_fees.groupBy("src", "dst").agg(F.min("fee_msat").alias("fee_msat"))
    hops = F.col("label.hops")
    total_fee = F.col("label.fee_msat") + F.when(hops > 0, F.col("fee_msat")).otherwise(
        0
    )
    seeds = network.starting_at_own(
        F.struct(F.lit(0).cast("long").alias("fee_msat"), F.lit(0).alias("hops"))
    )
    labels = run_bellman_ford(
        seeds, arcs, F.struct(total_fee.alias("fee_msat"), (hops + 1).alias("hops"))
    )
    return (
        network.with_keys(labels, "inner")
        .where("NOT is_own")
        .select("pub_key", "label.*")
    )


def find_widest_routes(network: Network) -> DataFrame:
    """Return the largest single payment we can send to each reachable node within channel limits."""
    arc_widths = network.numbered(
        enabled_arcs(network.edge_snapshot).select("src", "dst", "width_msat")
    )
    arcs = arc_widths.groupBy("src", "dst").agg(F.max("width_msat").alias("width_msat"))
    # Negate the widths because Bellman-Ford minimizes the label.
    labels = run_bellman_ford(
        network.starting_at_own(F.lit(-_UNLIMITED)),
        arcs,
        F.greatest("label", -F.col("width_msat")),
    )
    destinations = network.with_keys(labels, "inner").where("NOT is_own")
    return destinations.select("pub_key", (-F.col("label")).alias("width_msat"))
