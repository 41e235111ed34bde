"""Pure-Python reference implementations of graph algorithms."""

from collections import Counter


def components(edges) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def node_degrees(edges) -> Counter:
    """Return the degree of each node."""
    return Counter(node for edge in edges for node in edge)


def k_core_edges(edges: list, min_degree: int) -> list:
    """Return the k-core's edges by repeatedly pruning nodes with degree below `min_degree`."""
    degrees = node_degrees(edges)
    remaining_edges = [
        edge for edge in edges if min(degrees[node] for node in edge) >= min_degree
    ]
    return (
        edges if remaining_edges == edges else k_core_edges(remaining_edges, min_degree)
    )
