"""Message-passing utilities shared by the iterative graph algorithms.

Each superstep sends node values along outgoing arcs and aggregates the incoming messages. Arcs are not
reshuffled, the arcs of a hub (a high-degree node) are spread over many tasks, and messages to a hub are
combined map-side. Results are checkpointed every few supersteps, which bounds recomputation after executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import fill_null
from hopledger.operators.joins import allow_skew_join
from hopledger.session import (
    cached,
    cut_lineage,
    store_with_metrics,
    get_shuffle_partitions,
    written_out,
)

# About 20 MB, since the tables broadcast here have only a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

STEPS_PER_CHECKPOINT = 4

SendFn = Callable[[DataFrame], DataFrame]


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Broadcast ``df`` if its row ``count`` is small, otherwise prepare it for a skew-aware shuffle join."""
    return F.broadcast(df) if count <= MAX_BROADCAST_ROWS else allow_skew_join(df)


@contextmanager
def sending_along(arcs: DataFrame, node_count: int) -> Iterator[SendFn]:
    """Yield a function that joins a DataFrame with one row per ``node`` to each node's outgoing arcs.

    The DataFrame is broadcast for up to ``MAX_BROADCAST_ROWS`` nodes. For larger graphs, the arcs are
    partitioned once, with hubs salted into shards, and each call shuffles only the nodes.
    """
    if node_count <= MAX_BROADCAST_ROWS:
        yield lambda nodes: arcs.join(
            F.broadcast(nodes.withColumnRenamed("node", "src")), "src"
        )
    else:
        with sending_in_shards(arcs, get_shuffle_partitions(arcs.sparkSession)) as send:
            yield send


@contextmanager
def sending_in_shards(arcs: DataFrame, tasks: int) -> Iterator[SendFn]:
    """Like ``sending_along``, but allow multiple rows per node and salt the arcs evenly across ``tasks`` partitions."""
    shard_size = arcs.count() // (2 * tasks) + 1
    hubs = cut_lineage(
        arcs.groupBy("src")
        .agg(F.ceil(F.count("*") / shard_size).alias("shards"))
        .where("shards > 1")
    )
    keys = ["src", "shard"]
    num_shards = fill_null("shards", 1)

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        # Safe to broadcast: a hub has more arcs than fit in one shard, so there are fewer than two hubs per task.
        return (
            df.join(F.broadcast(hubs), "src", "left")
            .withColumn("shard", shard)
            .drop("shards")
        )

    salt = F.pmod(F.xxhash64(*arcs.columns), num_shards)
    all_salts = F.explode(F.sequence(F.lit(0), num_shards - 1))
    with cached(
        with_shard(arcs, salt).repartition(tasks, *keys).sortWithinPartitions(*keys)
    ) as salted_arcs:
        yield lambda nodes: salted_arcs.join(
            with_shard(nodes.withColumnRenamed("node", "src"), all_salts), keys
        )


def run_bellman_ford(
    nodes: DataFrame, arcs: DataFrame, next_label: Column, max_hops: float = math.inf
) -> DataFrame:
    """Compute the minimum ``label`` of each reachable ``node`` using Bellman-Ford.

    ``nodes`` lists every node, with an initial ``label`` for sources and null otherwise. ``next_label`` computes
    the label at an arc's destination from the ``label`` at its source and the arc's columns. Only nodes whose
    label improved propagate it; the rest are processed once per checkpoint. ``max_hops`` limits the search
    depth: the search stops at the first checkpoint at least that many hops from the sources.
    """
    # Self-loops let an improved node retain its label, so each superstep reads the previous result only once.
    self_loops = nodes.selectExpr("node AS src", "node AS dst")
    is_loop = F.col("src") == F.col("dst")
    arcs_with_loops = arcs.where(~is_loop).unionByName(
        self_loops, allowMissingColumns=True
    )
    arcs_with_loops, node_count = store_with_metrics(
        arcs_with_loops, F.count_if(is_loop)
    )

    old_label = F.when(is_loop, F.col("label"))
    msg_cols = (
        F.col("dst").alias("node"),
        old_label.otherwise(next_label).alias("label"),
        old_label.alias("held"),
    )
    label_aggs = (
        F.min("label").alias("label"),
        (~F.min("label").eqNullSafe(F.min("held"))).alias("is_changed"),
    )

    labels = nodes.where("label IS NOT NULL").withColumn("is_changed", F.lit(True))
    has_changed = True
    with sending_along(arcs_with_loops, node_count) as send:

        def send_messages(frontier: DataFrame) -> DataFrame:
            return send(frontier).where(is_loop | F.col("is_changed")).select(*msg_cols)

        hops = 0
        while has_changed and hops < max_hops:
            hops += STEPS_PER_CHECKPOINT
            frontier, best_labels = labels.where("is_changed"), labels.selectExpr(
                "node", "label AS best"
            )
            for _ in range(STEPS_PER_CHECKPOINT - 1):
                candidates = send_messages(frontier).groupBy("node").agg(*label_aggs)
                candidates = candidates.join(
                    broadcast_if_small(best_labels, node_count), "node", "left"
                )
                frontier = candidates.where("best IS NULL OR label < best").drop("best")
            all_candidates = send_messages(frontier).union(
                best_labels.select("node", "best", "best")
            )
            merged = all_candidates.groupBy("node").agg(*label_aggs)
            labels, has_changed = store_with_metrics(
                merged, F.bool_or("is_changed"), store=written_out
            )
    return labels.drop("is_changed")
