"""In-memory k-core peeling, used once the remaining graph fits in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def peel(
    min_degree: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Iteratively remove nodes below `min_degree` and yield the remaining (a, b) edges."""
    if not (edge_batches := list(batches)):
        return
    edges = pa.concat_batches(edge_batches)
    endpoints = pa.concat_arrays(edges.columns).dictionary_encode().indices.to_numpy()
    degrees = np.bincount(endpoints)
    end_offsets = np.cumsum(degrees)
    adjacency = np.roll(endpoints, len(edges))[np.argsort(endpoints)]
    remaining_degrees = degrees.copy()
    is_removed = degrees < min_degree
    frontier = np.flatnonzero(is_removed)
    while len(frontier):
        sizes = degrees[frontier]
        neighbours = adjacency[
            np.repeat(end_offsets[frontier] - np.cumsum(sizes), sizes)
            + np.arange(sizes.sum())
        ]
        np.subtract.at(remaining_degrees, neighbours, 1)
        frontier = np.unique(
            neighbours[
                (remaining_degrees[neighbours] < min_degree) & ~is_removed[neighbours]
            ]
        )
        is_removed[frontier] = True
    yield edges.filter(~is_removed[endpoints].reshape(2, -1).any(axis=0))
