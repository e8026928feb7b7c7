"""Simple, unoptimized reference implementations for verifying the distributed algorithms."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                )
            )
            costs[-1] = min(costs[-1], costs[-2] + 1)
    return costs[-1]


def page_rank(edges: Sequence[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank by solving the dense linear system for the stationary distribution."""
    nodes = {
        node: index
        for index, node in enumerate(
            {endpoint for edge in edges for endpoint in edge[:2]}
        )
    }
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes[source], nodes[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def shortest_paths(edges: Iterable[tuple]) -> list[tuple]:
    """Return sorted (source, target, cost, hops) rows using Dijkstra's algorithm."""
    adjacency = defaultdict(list)
    for source, target, cost in edges:
        adjacency[source].append((target, cost))
    paths = []
    for source in list(adjacency):
        visited, heap = {}, [(0, 0, source)]
        while heap:
            cost, hops, node = heapq.heappop(heap)
            if node not in visited:
                visited[node] = (cost, hops)
                for target, edge_cost in adjacency[node]:
                    heapq.heappush(heap, (cost + edge_cost, hops + 1, target))
        paths += [
            (source, node, *best) for node, best in visited.items() if node != source
        ]
    return sorted(paths)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative; ties count as half."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )
