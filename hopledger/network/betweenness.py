"""Approximate betweenness centrality: the fraction of shortest paths that pass through each node.

Runs Brandes' algorithm with adaptive source sampling. Each connected component is sampled independently, so
small components are computed exactly without reducing the sample for the others. Batches are added until the
estimated error is within tolerance, at the latest once every node has been used as a source.

A batch sends one message per source along every link, mostly within two or three BFS levels. The partition count
scales with the message count and high-degree nodes are sharded, so per-task memory does not grow with the network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hopledger.functions.columns import fill_null
from hopledger.network.components import label_connected_components
from hopledger.network.graph import Network, degrees
from hopledger.network.iteration import SendFn, sending_in_shards
from hopledger.operators.ordered import OrderedRows
from hopledger.session import checkpoint_and_count, cut_lineage, get_shuffle_partitions

# Error bounds must cover this many standard errors, which is exceeded by chance about once in 2,000 times.
_STANDARD_ERRORS = 3.5
_SUM_COLUMNS = ("dependency", "squares", "between")
# Approximate maximum number of messages aggregated per task, at roughly 100 bytes each.
MESSAGES_PER_TASK = 3_000_000


def _send_to_neighbours(values: DataFrame, send: SendFn, value_col: str) -> DataFrame:
    return send(values).selectExpr("source", "dst AS node", value_col)


def _group_by_source_and_node(messages: DataFrame, num_partitions: int) -> GroupedData:
    return messages.repartition(num_partitions, "source", "node").groupBy(
        "source", "node"
    )


def _compute_bfs_levels(
    sources: DataFrame, send: SendFn, num_partitions: int
) -> list[DataFrame]:
    """Count shortest ``paths`` from each ``source`` to each ``node``, with one DataFrame per depth starting at 1."""
    levels = [
        sources.select(F.col("node").alias("source"), "node", F.lit(1.0).alias("paths"))
    ]
    while True:
        # In an undirected graph, an already visited neighbour must be in one of the last two levels.
        visited = reduce(DataFrame.union, levels[-2:]).selectExpr(
            "source", "node", "paths", "true AS is_seen"
        )
        messages = _send_to_neighbours(levels[-1], send, "paths").withColumn(
            "is_seen", F.lit(False)
        )
        grouped = _group_by_source_and_node(visited.union(messages), num_partitions)
        aggregated = grouped.agg(
            F.sum("paths").alias("paths"), F.bool_or("is_seen").alias("is_seen")
        )
        frontier, frontier_size = checkpoint_and_count(
            aggregated.where("NOT is_seen").drop("is_seen")
        )
        if not frontier_size:
            return levels[1:]
        levels.append(frontier)


def _accumulate_dependencies(
    sources: DataFrame, send: SendFn, num_partitions: int
) -> DataFrame:
    """Return the Brandes dependency, its square and the intermediate node count for each source and ``node``."""
    dependencies = []
    credits = sources.selectExpr("node AS source", "node", "0D AS credit").where(
        F.lit(False)
    )
    for num_intermediates, level in reversed(
        list(enumerate(_compute_bfs_levels(sources, send, num_partitions)))
    ):
        messages = _send_to_neighbours(credits, send, "credit")
        grouped = _group_by_source_and_node(
            level.unionByName(messages, allowMissingColumns=True), num_partitions
        )
        aggregated = grouped.agg(
            F.max("paths").alias("paths"), F.sum("credit").alias("credit")
        )
        level_credits = cut_lineage(aggregated.where("paths IS NOT NULL")).fillna(
            0.0, ["credit"]
        )
        credits = level_credits.selectExpr(
            "source", "node", "credit + 1 / paths AS credit"
        )
        dependencies.append(
            level_credits.selectExpr(
                "node",
                "credit * paths",
                "pow(credit * paths, 2)",
                f"{num_intermediates}D",
            )
        )
    return reduce(DataFrame.union, dependencies).toDF("node", *_SUM_COLUMNS)


def _estimate_betweenness(
    node_stats: DataFrame, num_sampled: int
) -> tuple[Column, float, float]:
    """Return the per-node dependency sum estimate, its maximum standard error, and the total's relative standard error.

    The total depends on each source's distance to the other nodes. Distances are symmetric, so the sample
    estimates this for every node, even in a remote part of the graph where no source was sampled.
    """
    component_size = F.col("size").cast("double")
    sample_size = F.least("size", F.lit(num_sampled))
    variance_scale = component_size * (component_size - sample_size) / (sample_size - 1)
    variance = F.col("squares") / sample_size - (F.col("dependency") / sample_size) ** 2
    estimate = F.col("dependency") * component_size / sample_size
    component_stats = node_stats.groupBy("group", "size").agg(
        F.max(variance).alias("of_node"),
        F.var_pop(F.col("between") * component_size / sample_size).alias("of_source"),
        F.sum(estimate).alias("total"),
    )
    agg_exprs = (
        F.max(variance_scale * F.col("of_node")),
        F.sum(variance_scale * F.col("of_source")),
        F.sum("total"),
    )
    max_node_variance, total_variance, total = component_stats.agg(*agg_exprs).first()
    return (
        estimate,
        max(max_node_variance, 0) ** 0.5,
        total_variance**0.5 / total if total else 0.0,
    )


def betweenness(
    network: Network,
    max_error: float = 0.05,
    sum_error: float = 0.1,
    batch_size: int = 192,
) -> DataFrame:
    """Estimate the normalized betweenness centrality of each node.

    With high confidence, each estimate has an absolute error within ``max_error`` and their sum has a relative
    error within ``sum_error``. Each iteration samples ``batch_size`` more sources from every component with at
    least three nodes. Sources are chosen by public key hash, so the estimates are deterministic.
    """
    links, link_count = checkpoint_and_count(network.links())
    components = network.with_keys(label_connected_components(network, links))
    component_sizes = (
        components.groupBy("group").agg(F.count("*").alias("size")).where("size > 2")
    )
    candidates = components.join(network.per_node(component_sizes), "group").withColumn(
        "draw", F.xxhash64("pub_key")
    )
    ranked = (
        OrderedRows.checkpointed(candidates, ["group"], ["draw", "node"])
        .running_sum(rank=F.lit(1))
        .rows
    )
    node_cols = ["node", "group", "size", "rank"]
    node_stats, needs_more_samples = checkpoint_and_count(
        ranked.select(*node_cols, *(F.lit(0.0).alias(name) for name in _SUM_COLUMNS))
    )

    num_pairs = float(max((network.size - 1) * (network.size - 2), 1))
    num_sampled = 0
    estimate = F.lit(0.0)
    num_partitions = max(
        get_shuffle_partitions(links.sparkSession),
        link_count * batch_size // MESSAGES_PER_TASK + 1,
    )
    with sending_in_shards(links, num_partitions) as send:
        while needs_more_samples:
            sources = node_stats.where(
                F.col("rank").between(num_sampled + 1, num_sampled + batch_size)
            )
            dependencies = _accumulate_dependencies(sources, send, num_partitions)
            grouped = node_stats.unionByName(
                dependencies, allowMissingColumns=True
            ).groupBy("node")
            node_stats = cut_lineage(
                grouped.agg(*map(F.max, node_cols[1:]), *map(F.sum, _SUM_COLUMNS)).toDF(
                    *node_cols, *_SUM_COLUMNS
                )
            )
            num_sampled += batch_size
            estimate, max_node_stderr, sum_rel_stderr = _estimate_betweenness(
                node_stats, num_sampled
            )
            needs_more_samples = (
                _STANDARD_ERRORS * max_node_stderr > max_error * num_pairs
                or _STANDARD_ERRORS * sum_rel_stderr > sum_error
            )

    # Round off the trailing digits, which depend on floating-point summation order.
    centrality = F.format_string(
        "%.9e", F.least(fill_null(estimate, 0.0) / num_pairs, F.lit(1.0))
    ).cast("double")
    return network.with_keys(degrees(links).join(node_stats, "node", "left")).select(
        "pub_key",
        fill_null("neighbours", 0).alias("neighbours"),
        centrality.alias("betweenness"),
    )
