"""Naive reference implementation of connected components."""

from collections.abc import Iterable


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node ID in its component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
