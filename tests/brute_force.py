"""Single-machine reference implementations used to verify the distributed graph algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable

import numpy as np

Graph = dict[str, set[str]]


def build_undirected_graph(
    edges: Iterable[tuple[str, str]], nodes: Iterable[str] = ()
) -> Graph:
    """Build an adjacency map from each node to its neighbours."""
    graph = defaultdict(set, {node: set() for node in nodes})
    for u, v in edges:
        graph[u].add(v)
        graph[v].add(u)
    return dict(graph)


def find_reachable_nodes(graph: Graph, start: str) -> set[str]:
    """Return the nodes reachable from ``start``, using breadth-first search."""
    visited = frontier = {start}
    while (
        frontier := {neighbour for node in frontier for neighbour in graph[node]}
        - visited
    ):
        visited = visited | frontier
    return visited


def core_numbers(graph: Graph) -> dict[str, int]:
    """Compute core numbers by repeatedly removing nodes whose remaining degree is at most k."""
    cores, remaining, k = {}, set(graph), 0
    while remaining:
        low_degree_nodes = {
            node for node in remaining if len(graph[node] & remaining) <= k
        }
        cores.update(dict.fromkeys(low_degree_nodes, k))
        remaining -= low_degree_nodes
        k += not low_degree_nodes
    return cores


def betweenness(graph: Graph) -> dict[str, float]:
    """Compute exact betweenness centrality one connected component at a time, since no path crosses components."""
    pair_count = (len(graph) - 1) * (len(graph) - 2)
    scores = {}
    for start in graph:
        if start not in scores:
            component = {
                node: graph[node] for node in find_reachable_nodes(graph, start)
            }
            scores |= {
                node: raw_score / pair_count
                for node, raw_score in _compute_betweenness(component).items()
            }
    return scores


def _compute_betweenness(graph: Graph) -> dict[str, float]:
    """Compute unnormalized betweenness, counting shortest paths with powers of the adjacency matrix."""
    node_count = len(graph)
    adjacency = np.array([[v in graph[u] for v in graph] for u in graph], dtype=float)
    path_counts = np.eye(node_count)
    distance = np.where(np.eye(node_count), 0, np.inf)
    frontier = np.eye(node_count)
    depth = 0
    while (frontier := frontier @ adjacency * np.isinf(distance)).any():
        depth += 1
        path_counts = path_counts + frontier
        distance = np.where(frontier, depth, distance)
    scores = {}
    for index, node in enumerate(graph):
        is_on_shortest_path = np.add.outer(distance[index], distance[index]) == distance
        paths_through_node = (
            np.outer(path_counts[index], path_counts[index]) * is_on_shortest_path
        )
        paths_through_node[index, :] = paths_through_node[:, index] = 0
        scores[node] = (paths_through_node / np.maximum(path_counts, 1)).sum()
    return scores


def modularity(graph: Graph, community: dict[str, str]) -> float:
    """Compute the modularity of a community assignment."""
    total_degree = sum(map(len, graph.values()))
    internal_degree = sum(community[u] == community[v] for u in graph for v in graph[u])
    volumes = Counter(community[u] for u in graph for _ in graph[u])
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def max_flow_profit(
    arcs: Iterable[tuple[Hashable, Hashable, int, int]],
    source: Hashable,
    sink: Hashable,
) -> int:
    """Return the negated minimum cost over flows of any size. Arcs are (from, to, capacity, cost).

    Uses successive shortest paths, augmenting one unit at a time while the cheapest path has negative cost.
    """
    residual = [
        arc
        for u, v, capacity, cost in arcs
        for arc in ([u, v, capacity, cost], [v, u, 0, -cost])
    ]
    profit = 0
    while True:
        shortest, improved = {source: (0, [])}, True
        while improved:
            improved = False
            for index, (u, v, capacity, cost) in enumerate(residual):
                if (
                    capacity
                    and u in shortest
                    and (v not in shortest or shortest[u][0] + cost < shortest[v][0])
                ):
                    shortest[v], improved = (
                        shortest[u][0] + cost,
                        [*shortest[u][1], index],
                    ), True
        cost, path = shortest.get(sink, (0, []))
        if cost >= 0:
            return profit
        profit -= cost
        for index in path:
            residual[index][2] -= 1
            residual[index ^ 1][2] += 1
