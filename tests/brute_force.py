"""Single-machine reference implementations for validating the distributed algorithms."""

import heapq
from collections import defaultdict

import numpy as np

Edges = list[tuple[int, int, int]]


def page_rank(edges: Edges, damping: float = 0.85) -> dict[int, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    if not nodes:
        return {}
    node_index = {node: index for index, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(nodes, scores))


def shortest_paths(edges: Edges) -> list[tuple[int, int, int, int]]:
    adjacency = defaultdict(list)
    for source, target, cost in edges:
        adjacency[source].append((target, cost))
    paths = []
    for start in list(adjacency):
        settled, queue = {}, [(0, 0, start)]
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if node not in settled:
                settled[node] = (cost, hops)
                for target, edge_cost in adjacency[node]:
                    heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
        paths += [
            (start, node, *best) for node, best in settled.items() if node != start
        ]
    return sorted(paths)
