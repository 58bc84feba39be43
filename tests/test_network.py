"""Tests comparing graph algorithms with brute-force results on realistic networks and synthetic edge cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hopledger.network import iteration
from hopledger.network.betweenness import betweenness
from hopledger.sources.data_folder import load_tables
from tests import brute_force
from tests.compare import query
from tests.made_up import write_tables

OWN_KEYS_SQL = "SELECT pub_key FROM node_snapshot WHERE is_own"


def load_full_graph(data_dir):
    edges = query(data_dir, "SELECT node1_pub, node2_pub FROM edge_snapshot")[1]
    return brute_force.build_undirected_graph(
        edges,
        (
            pub_key
            for (pub_key,) in query(data_dir, "SELECT pub_key FROM node_snapshot")[1]
        ),
    )


def write_directed_network(data_dir, edges):
    edge_rows = [
        {
            "channel_id": channel_id,
            "node1_pub": f"n{src}",
            "node2_pub": f"n{dst}",
            "capacity": 1,
            "node1_policy": {},
        }
        for channel_id, (src, dst) in enumerate(edges)
    ]
    return write_tables(
        data_dir,
        edge_snapshot=edge_rows,
        node_snapshot=[{"pub_key": "n0", "is_own": True}],
    )


def test_skewed_edges_are_spread_across_partitions_and_not_reshuffled_between_steps(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    edges_df = session.range(6_000).selectExpr(
        "if(id % 10 = 0, id, 0) AS src", "id AS dst"
    )

    def get_partition_ids_by_edge(df):
        return dict(df.select("dst", F.spark_partition_id()).collect())

    with iteration.sending_along(
        edges_df, iteration.MAX_BROADCAST_ROWS + 1
    ) as send_messages:
        all_partition_ids, hub_partition_ids = (
            get_partition_ids_by_edge(send_messages(session.range(count).toDF("node")))
            for count in (6_000, 1)
        )
    assert (
        len(all_partition_ids) == 6_000
        and hub_partition_ids.items() <= all_partition_ids.items()
    )
    assert max(Counter(hub_partition_ids.values()).values()) < 0.55 * len(
        hub_partition_ids
    )


def assert_betweenness_within_bounds(rows, data_dir):
    exact_scores = brute_force.betweenness(load_full_graph(data_dir))
    assert max(abs(row.betweenness - exact_scores[row.pub_key]) for row in rows) <= 0.05
    assert sum(row.betweenness for row in rows) == pytest.approx(
        sum(exact_scores.values()), rel=0.1
    )
    assert all(row.betweenness == 0 for row in rows if row.neighbours < 2)


def assert_valid_communities(rows, data_dir):
    sql = f"SELECT node1_pub, node2_pub FROM edge_snapshot WHERE node1_pub NOT IN ({OWN_KEYS_SQL})"
    graph = brute_force.build_undirected_graph(
        query(data_dir, f"{sql} AND node2_pub NOT IN ({OWN_KEYS_SQL})")[1]
    )
    assert {row.pub_key: row.neighbours for row in rows} == {
        pub_key: len(neighbours) for pub_key, neighbours in graph.items()
    }
    for community_id, size in {(row.community, row.community_size) for row in rows}:
        members = {row.pub_key for row in rows if row.community == community_id}
        assert (min(members), len(members)) == (community_id, size)
        assert members <= brute_force.find_reachable_nodes(graph, community_id)
    return brute_force.modularity(graph, {row.pub_key: row.community for row in rows})
