"""Find near-duplicate embeddings with an exact, tiled cosine similarity search.

Vectors are rotated onto their principal axes so that the leading coordinates carry the most energy.
The dot product of two unit vectors is at most that of their leading coordinates plus the product of
their residual norms, so most pairs are pruned before the full dot product is computed. Vectors are
split into blocks along the first axis, and blocks that are too far apart on it are never compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.llm.components import component_labels, merge_labels
from bidlens.llm.frames import (
    deterministic_uniform,
    column,
    columns_except,
    look_up,
    broadcast_value,
)
from bidlens.scale.joins import skew_join
from bidlens.scale.staging import (
    stage_table,
    stage_and_release_intermediates,
    stage_with_metrics,
)

LINK_COLUMNS = ("n_links", "component_id", "kept")

_VALID_VECTOR_SQL = """id IS NOT NULL AND exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_SLABS_PER_UNIT = 128
_CHUNK_ROWS = 1024
# Bounds use single precision, so only pairs that miss the threshold by more than this are pruned.
_TOLERANCE = 1e-3
# The upper bound is checked each time the cumulative energy reaches one of these fractions.
_ENERGY_THRESHOLDS = (0.45, 0.7, 0.9)


def link_similar_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.9,
    block_rows: int = 8192,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least `threshold`.

    Adds `n_links` (the number of other rows linked to the row), `component_id` (the minimum id in
    its connected component) and `kept` (whether that id is its own). Identical vectors are
    deduplicated before comparison. Each task compares two blocks of about `block_rows` vectors and
    returns counts and a spanning forest instead of pairs. The principal axes are fitted on at most
    `sample_rows` vectors and only affect performance.

    A vector that is null, empty or zero, has a null or non-finite element, or has a null id gets no
    links and is kept. Vectors of different lengths are not linked. Duplicate rows are preserved and
    linked to each other, and empty input returns an empty result. Existing columns with the three
    output names are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    input_df = df.select(
        F.struct(*columns_except(df, LINK_COLUMNS)).alias("row"),
        column(id_column).alias("id"),
        column(vector_column).alias("vector"),
    ).withColumn("vector", F.expr(f"if({_VALID_VECTOR_SQL}, vector, NULL)"))
    clusters_df = stage_and_release_intermediates(
        lambda: _cluster_vectors(input_df, threshold, block_rows, sample_rows)
    )
    return skew_join(input_df, clusters_df, ["vector"], "left").selectExpr(
        "row.*",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def _cluster_vectors(
    df: DataFrame, threshold: float, block_rows: int, sample_rows: int
) -> DataFrame:
    """Return (vector, n_links, component) for each distinct valid vector."""
    grouped = df.filter("vector IS NOT NULL").groupBy("vector")
    distinct_df = grouped.agg(*alias_columns(id="min(id)", copies="count(*)"))
    nodes_df, metrics = stage_with_metrics(
        distinct_df.withColumn("number", F.monotonically_increasing_id()),
        count="count(*)",
    )
    sample_df = nodes_df.filter(
        deterministic_uniform(F.col("vector")) * metrics["count"] < sample_rows
    )
    sample = (
        sample_df.select("vector")
        .limit(sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    comparison = broadcast_value(df.sparkSession, _Comparison.fitted(sample, threshold))

    @F.arrow_udf("long")
    def assign_slab(vectors: pa.Array) -> pa.Array:
        return pa.array(comparison.value.slabs(vectors))

    tiles_df = _assign_tiles(
        stage_table(nodes_df.withColumn("slab", assign_slab("vector"))),
        threshold,
        block_rows,
    )
    schema = nodes_df.selectExpr(
        "number", "id AS a", "id AS b", "copies AS links"
    ).schema
    edges_df = stage_table(
        tiles_df.groupBy("size", "low", "high").applyInArrow(
            lambda tile: comparison.value.link(tile), schema
        )
    )
    counts_df = edges_df.groupBy("number").agg(*alias_columns(links="sum(links)"))
    labels_df = component_labels(edges_df.filter("a <> b")).toDF("id", "component")
    return (
        nodes_df.join(counts_df, "number", "left")
        .join(labels_df, "id", "left")
        .selectExpr(
            "vector",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, id) AS component",
        )
    )


def _assign_tiles(nodes_df: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Replicate each vector to every (low, high) tile that pairs its block with a block in range.

    Vectors are ordered by slab (a narrow bucket on the first axis), pseudorandomly within each
    slab, and then split into blocks, so a skewed slab simply spans more blocks.
    """
    slab_radius = (
        math.floor((math.sqrt(2 - 2 * threshold) + _TOLERANCE) * _SLABS_PER_UNIT) + 1
    )
    window = Window.partitionBy("size").orderBy("slab")

    def count_rows_through(slab_offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, slab_offset)
        return F.coalesce(F.sum("count").over(frame), F.lit(0))

    vectors_df = nodes_df.withColumn("size", F.size("vector"))
    offsets = alias_columns(
        before=count_rows_through(-1),
        behind=count_rows_through(-slab_radius - 1),
        end=count_rows_through(slab_radius),
    )
    slabs_df, metrics = stage_with_metrics(
        vectors_df.groupBy("size", "slab").count().select("*", *offsets),
        count="count(*)",
    )
    block_pairs_df = look_up(
        vectors_df, slabs_df, metrics["count"], ["size", "slab"]
    ).selectExpr(
        *vectors_df.columns,
        f"(before + pmod(xxhash64(vector), count)) DIV {block_rows} AS block",
        f"explode(sequence(behind DIV {block_rows}, (end - 1) DIV {block_rows})) AS other",
    )
    tile_columns = alias_columns(
        low="least(block, other)",
        high="greatest(block, other)",
        is_low="block <= other",
    )
    return block_pairs_df.select(
        "size", "number", "id", "copies", "vector", *tile_columns
    )


@dataclass(frozen=True)
class _Comparison:
    """Compares vectors by cosine similarity, pruning pairs with an upper bound.

    `axes` holds the principal axes as columns, and `stops` holds the axis counts after which the
    bound is checked.
    """

    threshold: float
    axes: np.ndarray
    stops: tuple[int, ...]

    @staticmethod
    def fitted(sample: pa.ListArray, threshold: float) -> "_Comparison":
        """Fit the principal axes on the sample vectors that have the most common length."""
        if not len(sample):
            return _Comparison(threshold, np.zeros((0, 0)), ())
        sizes = sample.value_lengths().to_numpy()
        values, norms = _scale_vectors(
            sample.filter(sizes == np.bincount(sizes).argmax())
        )
        unit_vectors = values / norms[:, None]
        eigenvalues, axes = np.linalg.eigh(unit_vectors.T @ unit_vectors)
        stops = (
            np.searchsorted(
                np.cumsum(eigenvalues[::-1]) / len(unit_vectors), _ENERGY_THRESHOLDS
            )
            + 1
        )
        return _Comparison(
            threshold, axes[:, ::-1].copy(), tuple(np.unique(stops).tolist())
        )

    def slabs(self, vectors: pa.ListArray) -> np.ndarray:
        """Return each normalized vector's slab, its bucket on the first principal axis."""
        sizes = vectors.value_lengths().to_numpy()
        projections = np.zeros(len(vectors))
        for size in np.unique(sizes):
            projections[sizes == size] = self._turned(
                *_scale_vectors(vectors.filter(sizes == size)), 1
            )[:, 0]
        return np.floor(projections * _SLABS_PER_UNIT).astype(np.int64)

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each linked vector's link count and component representative within a tile."""
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        labels = np.arange(len(tile))
        for rows, columns, adjacency in self._linked_patches(tile):
            link_counts[rows] += adjacency @ copies[columns]
            link_counts[columns] += copies[rows] @ adjacency
            src, dst = np.nonzero(adjacency & (labels[rows, None] != labels[columns]))
            labels = merge_labels(labels, rows[src], columns[dst])
        edges = {"a": tile["id"], "b": tile["id"].take(labels)}
        return pa.table(
            {"number": tile["number"], **edges, "links": link_counts}
        ).filter(link_counts > 0)

    def _linked_patches(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (rows, columns, adjacency matrix) chunks, considering each pair in the tile once."""
        values, norms = _scale_vectors(tile["vector"].combine_chunks())
        segments = self._steps(self._turned(values, norms))
        is_low = tile["is_low"].to_numpy()
        is_diagonal = tile["low"][0] == tile["high"][0]
        for i, row_chunk in enumerate(_chunk_row_indices(is_low)):
            for column_chunk in (
                _chunk_row_indices(is_low)[i:]
                if is_diagonal
                else _chunk_row_indices(~is_low)
            ):
                rows, columns = self._within_bound(segments, row_chunk, column_chunk)
                if len(rows):
                    similarities = values[rows] @ values[columns].T
                    similarities /= np.outer(norms[rows], norms[columns])
                    unique_pair_mask = rows[:, None] < columns if is_diagonal else True
                    yield rows, columns, (
                        similarities >= self.threshold
                    ) & unique_pair_mask

    def _within_bound(
        self, segments: list[np.ndarray], rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and columns with a pair whose similarity can still reach the threshold."""
        partial_products = None
        for segment in segments:
            bounds = segment[rows] @ segment[columns].T
            if partial_products is not None:
                bounds += partial_products
            row_mask = bounds.max(axis=1) >= self.threshold - _TOLERANCE
            if not row_mask.any():
                return rows[:0], columns[:0]
            bounds = bounds[row_mask]
            column_mask = bounds.max(axis=0) >= self.threshold - _TOLERANCE
            rows = rows[row_mask]
            columns = columns[column_mask]
            partial_products = bounds[:, column_mask] - np.outer(
                segment[rows, -1], segment[columns, -1]
            )
        return rows, columns

    def _steps(self, projected: np.ndarray) -> list[np.ndarray]:
        """Split the coordinates at `stops`, appending the norm of all later ones to each segment."""
        return [
            np.column_stack(
                [projected[:, start:end], np.linalg.norm(projected[:, end:], axis=1)]
            ).astype("f4")
            for start, end in pairwise((0, *self.stops))
        ]

    def _turned(
        self, values: np.ndarray, norms: np.ndarray, num_axes: int | None = None
    ) -> np.ndarray:
        """Normalize vectors and project them onto the first `num_axes` principal axes.

        Vectors whose length differs from the fitted length are only normalized.
        """
        dims_match = values.shape[1] == len(self.axes)
        return (values @ self.axes[:, :num_axes] if dims_match else values) / norms[
            :, None
        ]


def _scale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to avoid overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.linalg.norm(values, axis=1)


def _chunk_row_indices(mask: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [
        indices[start : start + _CHUNK_ROWS]
        for start in range(0, len(indices), _CHUNK_ROWS)
    ]
