"""Reference implementation of connected components using union-find."""

from collections.abc import Hashable, Iterable


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
