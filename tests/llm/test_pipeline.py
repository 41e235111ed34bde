"""Test that each pipeline stage removes only its target documents from a synthetic corpus."""

from itertools import zip_longest
from random import Random

import pytest

import corpus_pipeline
from bidlens.llm.tables import read_corpus_table
from tests.llm import corpus
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted,
    generate_words,
    insert_toxic_words,
)

CLEAN = {*range(240), None}
TOXIC = set(range(240, 300))
WITHOUT_LANGUAGE = {300, 301, 302, 303}
COPIES = {304, 305}
LEAKED = {306}
LONG = {307}
ALL_IDS = CLEAN | TOXIC | WITHOUT_LANGUAGE | COPIES | LEAKED | LONG
REMOVED_IDS_BY_STAGE = {
    "toxicity": TOXIC,
    "language_id": WITHOUT_LANGUAGE,
    "near_dedup": COPIES | {301},
    "decontamination": LEAKED,
    "packing": set(),
}


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    rng, languages = Random(17), list(SYLLABLES) * 100
    texts = [generate_words(rng, 80, lang) for lang in languages]
    texts[240:] = [insert_toxic_words(rng, text) for text in texts[240:]]
    benchmark_words = generate_words(rng, 20)
    texts += [
        None,
        [],
        ["12", "+", "34"],
        ["совсем", "другие", "буквы"],
        texts[0],
        texts[1][:-2],
    ]
    texts += [
        generate_words(rng, 50) + benchmark_words[5:15],
        generate_words(rng, 30_000, "bb"),
    ]
    joined_texts = [text if text is None else " ".join(text) for text in texts]
    docs = list(zip_longest(range(len(texts)), joined_texts, languages))
    return corpus.write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=[*docs, docs[2], (None, " ".join(generate_words(rng, 80)))],
        labels=[(n, int(n in TOXIC)) for n in range(290)] + [(295, None), (999, 1)],
        benchmark=[(1, " ".join(benchmark_words)), (2, None)],
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=list(REMOVED_IDS_BY_STAGE)
)
def test_stage_removes_expected_documents_and_preserves_columns(
    spark, planted, name, stage
):
    docs_df = read_corpus_table(spark, planted, "documents")
    docs_df = corpus.with_colliding_columns(
        docs_df, "score", "rejected", "kept", "n_hit", "toxic", "held_out"
    )
    actual = collect_sorted(stage(spark, docs_df, planted))
    assert ALL_IDS - {row["doc_id"] for row in actual} == REMOVED_IDS_BY_STAGE[name]
    assert sum(row["doc_id"] == 2 for row in actual) == (
        1 if name == "near_dedup" else 2
    )
    if name != "packing":
        input_by_id = {row["doc_id"]: row for row in collect_sorted(docs_df)}
        assert all(
            list(row.items()) == list(input_by_id[row["doc_id"]].items())
            for row in actual
        )


def test_pipeline_packs_exactly_the_clean_documents(spark, planted):
    chunks = collect_sorted(corpus_pipeline.run(spark, planted))
    assert [row["doc_id"] for row in chunks if row["piece"] == 0] == [
        *range(240),
        *LONG,
        None,
    ]
    assert all(row["offset"] + len(row["ids"]) // 4 <= 2048 for row in chunks)


def test_every_stage_runs_on_empty_tables(spark, tmp_path):
    corpus_pipeline.main([corpus.write_tables(tmp_path), str(tmp_path / "sequences")])
    assert spark.read.parquet(str(tmp_path / "sequences")).count() == 0
