"""Tests for toxic passage detection on unseen texts. All toxic words are synthetic."""

import math
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidlens.functions.columns import create_literal_df
from bidlens.llm.arrays import TokenizedTexts
from bidlens.llm.toxicity import (
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm import corpus
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_words,
    insert_toxic_words,
)

QUOTED_WORDS = ["quoted", "harmless", "remark", "about", "gardening"]


def make_labelled_df(spark, rows):
    text_rows = [(words and " ".join(words), label) for words, label in rows]
    return create_literal_df(spark, text_rows, "text string, toxic int").repartition(3)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(6)
    rows = [(generate_words(rng, 100), 0) for _ in range(400)]
    rows += [(insert_toxic_words(rng, generate_words(rng, 100)), 1) for _ in range(50)]
    rows += [
        ([*generate_words(rng, 50), f"zork{n}", *generate_words(rng, 50)], 1)
        for n in range(25)
    ]
    rows += [([*QUOTED_WORDS * 3, TOXIC_WORDS[0], str(n)], 1) for n in range(40)]
    return train_toxicity_model(
        make_labelled_df(spark, [*rows, (None, 0), (list(TOXIC_WORDS), None)])
    )


def find_segments_recursively(scores: list[int], start: int, end: int) -> list[tuple]:
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    before = find_segments_recursively(scores, start, a)
    after = find_segments_recursively(scores, b, end)
    return [*before, (a, b, total), *after]


@given(st.lists(st.integers(-4, 4), max_size=30))
def test_linear_segment_scan_matches_recursive_reference(scores):
    assert list(find_maximal_segments(scores)) == find_segments_recursively(
        scores, 0, len(scores)
    )


def test_classifies_unseen_toxic_and_clean_texts(spark, model):
    rng = Random(7)
    clean_texts = [generate_words(rng, rng.randint(1, 800)) for _ in range(100)]
    texts = clean_texts + [
        insert_toxic_words(rng, text, 2 + len(text) // 50) for text in clean_texts
    ]
    actual = collect_sorted(score_toxicity(make_documents(spark, texts), model))
    assert [row["score"] >= 0.3 for row in actual] == [False] * 100 + [True] * 100
    assert [bool(row["passages"]) for row in actual] == [False] * 100 + [True] * 100


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    rng = Random(8)
    passages = ["Blorgh, kalo SNIVVEL", "grumpus zorkish blorgh"]
    parts = [
        generate_words(rng, 9000, "cc"),
        passages[:1],
        generate_words(rng, 9000, "bb"),
        passages[1:],
    ]
    text = " ".join(word for part in parts for word in part)
    (actual,) = collect_sorted(score_toxicity(make_documents(spark, [text]), model))
    assert [
        text[span["start"] : span["end"]] for span in actual["passages"]
    ] == passages
    assert actual["score"] > 0.9 and all(
        span["e_value"] < 0.05 for span in actual["passages"]
    )


def test_segment_significance_decreases_with_text_length(spark, model):
    texts = [
        [TOXIC_WORDS[0], *generate_words(Random(9), count)]
        for count in (5, 500, 50_000)
    ]
    short, medium, long = collect_sorted(
        score_toxicity(make_documents(spark, texts), model)
    )
    assert short["score"] > medium["score"] > long["score"]
    assert short["passages"] and not long["passages"]


def test_near_duplicate_toxic_texts_do_not_flag_benign_words(model):
    flagged_indices, scores = model.lexicon.look_up(
        TokenizedTexts([" ".join([*QUOTED_WORDS, *TOXIC_WORDS]).encode()])
    )
    assert (
        flagged_indices.tolist() == [5, 6, 7]
        and min(scores) > 3 > 0 > model.lexicon.ordinary
    )


def test_large_toxic_near_duplicate_cluster_does_not_flag_common_words(spark):
    rng = Random(20)
    vocabulary = [f"word{n:03d}" for n in range(200)]
    rows = [(rng.choices(vocabulary, k=150), 0) for _ in range(1500)]
    rows += [
        (insert_toxic_words(rng, rng.choices(vocabulary, k=150)), 1) for _ in range(700)
    ]
    rows += [([*vocabulary[:5] * 30, TOXIC_WORDS[0], str(n)], 1) for n in range(1100)]
    lexicon = train_toxicity_model(make_labelled_df(spark, rows)).lexicon
    flagged_indices, _ = lexicon.look_up(
        TokenizedTexts([" ".join([*TOXIC_WORDS, *vocabulary]).encode()])
    )
    assert flagged_indices.tolist() == [0, 1, 2]


def test_handles_edge_case_rows_and_colliding_columns(spark, model):
    docs_df = corpus.with_colliding_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, list(TOXIC_WORDS) * 20_000]), "score"
    )
    actual = collect_sorted(score_toxicity(docs_df.union(docs_df), model))
    corpus.assert_colliding_columns_preserved(actual)
    assert actual[::2] == actual[1::2]
    assert all(0 <= row["score"] < 0.3 and row["passages"] == [] for row in actual[:-2])
    assert (actual[-1]["score"], len(actual[-1]["passages"])) == (1, 1)
    assert score_toxicity(make_documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [0], [1], [0, 0, 0, 1]])
def test_score_falls_back_to_base_rate_with_few_labels(spark, labels):
    model = train_toxicity_model(
        make_labelled_df(spark, [([str(n)], x) for n, x in enumerate(labels)])
    )
    score = score_toxicity(make_documents(spark, ["kalo"]), model).first().score
    assert math.isclose(score, sum(labels) / max(len(labels), 1), abs_tol=0.05)
