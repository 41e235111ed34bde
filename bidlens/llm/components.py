"""Connected components for duplicate graphs, where related edges are mostly in the same partition."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bidlens.functions.columns import alias_columns
from bidlens.llm.frames import ship_package
from bidlens.scale.graphs import connected_components
from bidlens.scale.joins import skew_join
from bidlens.scale.staging import stage_table, stage_with_metrics


def component_labels(
    edges_df: DataFrame, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Return (node, component) for all endpoints `a` and `b`, labeling components by minimum node.

    Each task first contracts its edges into stars, `edges_per_chunk` at a time. Only stars that
    share a node with another star go through the iterative connected components algorithm.
    """
    ship_package(edges_df.sparkSession)
    edges_df, metrics = stage_with_metrics(edges_df.select("a", "b"), links="count(*)")
    num_partitions = metrics["links"] // edges_per_chunk + 1
    schema = edges_df.toDF("node", "component").schema
    stars_df = stage_table(
        edges_df.coalesce(num_partitions).mapInArrow(
            partial(_contract_edges, edges_per_chunk), schema
        )
    )
    if num_partitions == 1:
        return stars_df

    min_labels_df = stage_table(
        stars_df.groupBy("node").agg(*alias_columns(centre="min(component)"))
    )
    cross_edges_df = skew_join(stars_df, min_labels_df, ["node"]).filter(
        "component <> centre"
    )
    components_df = connected_components(
        cross_edges_df.selectExpr("centre AS a", "component AS b").distinct()
    )
    centre_labels_df = components_df.selectExpr("node AS centre", "component")
    return skew_join(min_labels_df, centre_labels_df, ["centre"], "left").selectExpr(
        "node", "coalesce(component, centre) AS component"
    )


def _contract_edges(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_per_chunk:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    src, dst = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
    centres = merge_labels(np.arange(len(nodes)), src, dst)
    return pa.record_batch({"node": nodes, "component": nodes.take(centres)})


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components joined by the given edges, labeling each by its minimum node index."""
    labels = labels.copy()
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels
