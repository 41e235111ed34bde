"""Test language identification and rejection on unseen texts."""

from random import Random

import numpy as np
import pytest

from bidlens.functions.columns import create_literal_df
from bidlens.llm.language import identify_languages, train_language_model
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    collect_sorted,
    generate_words,
)


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(1)
    rows = [
        (lang, " ".join(generate_words(rng, 40, lang)))
        for lang in SYLLABLES
        for _ in range(60)
    ]
    return make_labelled_df(
        spark, [*rows, (None, "kalo"), ("aa", None), ("only digits", "123")]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, sample_per_language=25)


def test_identifies_language_of_unseen_texts(spark, model):
    rng, languages = Random(2), list(SYLLABLES) * 50
    texts = [generate_words(rng, rng.randint(3, 60), lang) for lang in languages]
    actual = collect_sorted(identify_languages(make_documents(spark, texts), model))
    assert [row["lang_pred"] for row in actual] == languages
    assert all(0.9 < row["score"] <= 1 and not row["rejected"] for row in actual)


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    rng = Random(3)
    texts = [
        " ".join(generate_words(rng, 3000, "bb") + generate_words(rng, 9000, "cc")),
        "(Kalo",
        "...",
        "Ö",
    ]
    batch_predictions = model.predict([text.encode() for text in texts]).to_pylist()
    assert [row["lang_pred"] for row in batch_predictions] == ["cc", "aa", "und", "bb"]
    assert batch_predictions == [
        model.predict([text.encode()])[0].as_py() for text in texts
    ]


def test_scores_are_calibrated_for_overlapping_languages(spark):
    rng = Random(4)

    def generate_text(lang: str, count: int) -> str:
        weights = [3, 2, 1, 1, 1, 1, 1, 1][:: 1 if lang == "north" else -1]
        words = (rng.choices(SYLLABLES["aa"], weights, k=2) for _ in range(count))
        return " ".join(map("".join, words))

    languages = ["north", "south"] * 1000
    training_df = make_labelled_df(
        spark, [(lang, generate_text(lang, 80)) for lang in languages[:400]]
    )
    model = train_language_model(training_df, least_score=0.9)
    predictions = model.predict(
        [generate_text(lang, rng.randint(1, 25)).encode() for lang in languages]
    )
    lang_pred, score, rejected = (
        values.to_numpy(zero_copy_only=False) for values in predictions.flatten()
    )
    is_correct = lang_pred == languages
    assert 0.7 < is_correct.mean() == pytest.approx(score.mean(), abs=0.04)
    assert 0.1 < rejected.mean() < 0.9 and is_correct[~rejected].mean() > 0.95


def test_boilerplate_in_another_language_does_not_cause_rejection(spark):
    rng, languages = Random(19), list(SYLLABLES) * 200
    footer = generate_words(rng, 40)
    texts = [
        " ".join(generate_words(rng, 80, lang) + footer * rng.randrange(2))
        for lang in languages
    ]
    model = train_language_model(make_labelled_df(spark, zip(languages[:300], texts)))
    predictions = model.predict([text.encode() for text in texts[300:]]).to_pylist()
    assert [(r["lang_pred"], r["rejected"]) for r in predictions] == [
        (x, False) for x in languages[300:]
    ]


def test_unknown_script_is_rejected_but_assigned_a_known_language(model):
    (prediction,) = model.predict(["совсем другие буквы".encode()]).to_pylist()
    assert prediction["rejected"] and prediction["lang_pred"] in SYLLABLES


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = train_language_model(
        training.repartition(5), sample_per_language=25
    )
    assert retrained_model.languages == model.languages == tuple(SYLLABLES)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_sample_respects_byte_limit(training, model):
    byte_limited_model = train_language_model(
        training, sample_per_language=25, sample_bytes=1
    )
    single_sample_model = train_language_model(training, sample_per_language=1)
    assert np.array_equal(byte_limited_model.embeddings, single_sample_model.embeddings)
    assert not np.array_equal(byte_limited_model.embeddings, model.embeddings)


def test_learns_language_with_only_duplicate_texts(spark):
    rows = [("aa", "kalo mita")] * 500 + [("bb", "schber pfung")]
    model = train_language_model(make_labelled_df(spark, rows), sample_per_language=2)
    assert model.predict([b"kalo mita", b"schber pfung"]).field(0).to_pylist() == [
        "aa",
        "bb",
    ]


def test_handles_edge_case_rows_and_colliding_columns(spark, model):
    docs_df = corpus.with_colliding_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "score", "rejected"
    )
    actual = collect_sorted(identify_languages(docs_df.union(docs_df), model))
    corpus.assert_colliding_columns_preserved(actual)
    assert actual[::2] == actual[1::2]
    predictions = [
        (row["lang_pred"], row["score"], row["rejected"]) for row in actual[::2]
    ]
    assert predictions[:4] == [("und", 0, True)] * 4
    assert all(
        lang in SYLLABLES and 0 < score <= 1 for lang, score, _ in predictions[4:]
    )


def test_handles_empty_tables(spark, model):
    assert identify_languages(make_documents(spark, []), model).count() == 0
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert identify_languages(make_documents(spark, ["kalo"]), empty_model).first()[
        2:
    ] == ("und", 0, True)
