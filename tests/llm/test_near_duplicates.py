"""Test MinHash estimates of weighted Jaccard similarity and check clusters against brute force."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlens.functions.columns import create_literal_df
from bidlens.llm import frames, near_duplicates
from bidlens.llm.bag_minhash import ShingleBags, compute_signatures, pairwise_jaccard
from bidlens.llm.components import component_labels
from bidlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm import corpus
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_words,
)
from tests.support.graph_rules import components

TEXTS = st.lists(st.text("ab !", max_size=60), min_size=1, max_size=6)


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}".replace(".", "")
    return words


@pytest.mark.parametrize(
    ("counts", "other_counts"),
    [
        ([1], [3]),
        ([5], [7]),
        ([700, 1], [1000, 0]),
        ([1] * 300, [1] * 200),
        ([1, 2, 3], [3, 2, 1]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(counts, other_counts):
    def make_signatures(word_counts: list[int]):
        texts = [
            "".join(f"t{trial}w{n} " * c for n, c in enumerate(word_counts))
            for trial in range(150)
        ]
        return compute_signatures(
            ShingleBags([text.encode() for text in texts], 1), 192
        )

    intersection = sum(map(min, counts, other_counts))
    similarity = intersection / (sum(counts) + sum(other_counts) - intersection)
    assert (
        make_signatures(counts) == make_signatures(other_counts)
    ).mean() == pytest.approx(similarity, abs=0.01)


@settings(deadline=None)
@given(TEXTS)
def test_signature_is_independent_of_batch(texts):
    batch_signatures = compute_signatures(
        ShingleBags([text.encode() for text in texts], 2), 24
    ).tolist()
    assert batch_signatures == [
        compute_signatures(ShingleBags([text.encode()], 2), 24)[0].tolist()
        for text in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_pairwise_jaccard_is_exact(texts):
    bags = [corpus.count_shingles(text) for text in texts]
    expected = [
        [corpus.weighted_jaccard(left, right) for right in bags] for left in bags
    ]
    assert (
        pairwise_jaccard(
            list(ShingleBags([text.encode() for text in texts], 5))
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(("block_texts", "broadcast_rows"), [(512, 1000), (4, -1)])
def test_clusters_match_brute_force(
    spark, scattered, monkeypatch, block_texts, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng = Random(10)
    dense_base, sparse_base, chain, passage = (
        generate_words(rng, 100) for _ in range(4)
    )
    texts = [dense_base] * 30 + [
        apply_random_edits(rng, dense_base, 1) for _ in range(50)
    ]
    texts += [
        apply_random_edits(rng, sparse_base, rng.randint(1, 3)) for _ in range(50)
    ]
    texts += [chain := apply_random_edits(rng, chain, 2) for _ in range(30)]
    texts += [passage + generate_words(rng, 40) for _ in range(10)]
    texts += [passage[:8], passage[:9], passage[10:20] * 3, passage[10:20] * 9]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        "?!",
        "X.",
        LONG_TEXT + " and a new end",
    ]
    rng.shuffle(texts)
    docs_df = corpus.with_colliding_columns(
        make_documents(spark, texts), "class_id", "kept"
    )
    actual = collect_sorted(
        cluster_near_duplicates(
            docs_df, likeness=SimilarityConfig(block_texts=block_texts)
        )
    )
    expected = enumerate(corpus.brute_force_duplicate_clusters(texts))
    assert actual == [
        dict(doc_id=n, class_id=cluster_id, kept=n == cluster_id)
        for n, cluster_id in expected
    ]


def test_skips_comparisons_between_texts_sharing_only_a_template(spark, monkeypatch):
    rng = Random(18)
    tile_row_counts = []
    original_links = near_duplicates._links

    def links_spy(tiles_df, config):
        tile_row_counts.append(tiles_df.count())
        return original_links(tiles_df, config)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    template = generate_words(rng, 90)
    texts = [template + generate_words(rng, 18) for _ in range(2000)]
    docs_df = make_documents(spark, [*texts, texts[7][:-1], texts[9] + ["more"]])
    duplicates_df = cluster_near_duplicates(
        docs_df, likeness=SimilarityConfig(block_texts=16)
    ).filter("NOT kept")
    assert sorted(row[:2] for row in duplicates_df.collect()) == [(2000, 7), (2001, 9)]
    assert sum(tile_row_counts) < 3 * len(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        ("b", "same"),
        ("a", "Same!"),
        ("a", "Same!"),
        ("c", "other"),
        (None, "same"),
    ]
    docs_df = corpus.with_colliding_columns(
        create_literal_df(spark, rows, "name string, body string"), "kept"
    )
    actual = collect_sorted(drop_near_duplicates(docs_df, "name", "body"), "name")
    corpus.assert_colliding_columns_preserved(actual)
    assert [row["name"] for row in actual] == ["a", "c", None] and list(
        actual[0]
    ) == docs_df.columns


def test_handles_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_labels_connected_components_across_partitions(spark):
    rng = Random(11)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    labels_df = component_labels(
        create_literal_df(spark, edges, "a long, b long").repartition(4), 60
    )
    assert dict(labels_df.collect()) == {
        n: min(component) for component in components(edges) for n in component
    }
