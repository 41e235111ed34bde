"""Tests that early stopping and tiling find the same links as a brute-force all-pairs comparison."""

import numpy as np
import pytest

from bidlens.functions.columns import create_literal_df
from bidlens.llm.similar_vectors import LINK_COLUMNS, link_similar_vectors
from tests.llm import corpus
from tests.llm.corpus import collect_sorted
from tests.support.graph_rules import components


def embeddings(spark, rows):
    return create_literal_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def collect_links(df) -> list[tuple]:
    return [
        tuple(row[name] for name in LINK_COLUMNS)
        for row in collect_sorted(df, "vec_id")
    ]


@pytest.mark.parametrize(
    ("size", "count", "block_rows", "threshold"),
    [(24, 2600, 8192, 0.9), (24, 600, 100, 0.9), (3, 500, 30, 0.995)],
    ids=["several patches", "several blocks", "blocks out of reach"],
)
def test_links_match_all_pairs_comparison(
    spark, scattered, size, count, block_rows, threshold
):
    rng = np.random.default_rng(15)
    centroids = rng.normal(size=(count // 4, size))
    cluster_ids = rng.integers(len(centroids), size=count) * (np.arange(count) % 3 > 0)
    vectors = (
        centroids[cluster_ids] + rng.normal(0, 0.35, (count, size))
    ) * np.linspace(2, 0.5, size)
    vectors[::10] = vectors[1]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    min_ids = {
        n: min(group)
        for group in components(np.argwhere(adjacency).tolist())
        for n in group
    }
    input_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = link_similar_vectors(
        input_df, threshold=threshold, block_rows=block_rows, sample_rows=50
    )
    assert collect_links(result_df) == [
        (adjacency[n].sum() - 1, min_ids[n], min_ids[n] == n) for n in range(count)
    ]


def test_handles_edge_case_vectors_and_colliding_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0, 0],
        [np.nan, 1, 0, 0],
        [np.inf, 0, 0, 0],
    ] * 2
    at_threshold = [9.0, 3, 3, 1]
    below_threshold = [9.0, -3, -3, -1.000001]
    vectors = [
        [1.0, 0, 0, 0],
        at_threshold,
        below_threshold,
        [0, 0, 1e300, 0],
        [0, 0, 5e-324, 0],
    ]
    vectors += [[1.0, 0], [2.0, 0.1], [-1.0, 0, 0, 0], *invalid_vectors]
    rows = [*enumerate(vectors), (7, vectors[7]), (None, vectors[0])]
    result_df = link_similar_vectors(
        corpus.with_colliding_columns(embeddings(spark, rows), *LINK_COLUMNS)
    )
    corpus.assert_colliding_columns_preserved(collect_sorted(result_df, "vec_id"))
    assert collect_links(result_df) == [
        *[(1, 0, True), (1, 0, False), (0, 2, True), (1, 3, True), (1, 3, False)],
        *[(1, 5, True), (1, 5, False), (1, 7, True), (1, 7, True)],
        *[(0, n, True) for n in (*range(8, 20), None)],
    ]


@pytest.mark.parametrize("rows", [[], [(5, None)], [(5, [1.0])]])
def test_handles_empty_or_single_row_input(spark, rows):
    assert collect_links(link_similar_vectors(embeddings(spark, rows))) == [
        (0, 5, True)
    ] * len(rows)
