"""Test Wu-Manber contamination detection against a brute-force reference."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlens.functions.columns import create_literal_df
from bidlens.llm.arrays import TokenizedTexts
from bidlens.llm.decontamination import CONTAMINATION_COLUMNS, detect_contamination
from bidlens.llm.wu_manber import NgramMatcher
from tests.llm import corpus
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_words,
)

TEXTS = st.lists(
    st.lists(st.sampled_from(["a ", "B,", "é ", "É-", "c"]), max_size=40).map("".join)
)


def make_benchmark(spark, items, id_type: str = "long"):
    return create_literal_df(spark, items, f"item_id {id_type}, text string")


def collect_contamination(
    texts: list[str], items: list[str], ngram_size: int
) -> list[tuple]:
    matcher = NgramMatcher(
        pa.array(range(len(items)), "int64"), [x.encode() for x in items], ngram_size
    )
    results = matcher.search([text.encode() for text in texts]).to_pylist()
    return [(row["n_words"], set(row["hit_words"]), row["item_ids"]) for row in results]


@settings(deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 10))
def test_ngram_search_matches_brute_force(texts, items, ngram_size):
    assert collect_contamination(
        texts, items, ngram_size
    ) == corpus.brute_force_contamination(texts, list(enumerate(items)), ngram_size)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", property(lambda self: np.zeros(len(self), np.uint64))
    )
    assert collect_contamination(["a b c d", "a x c"], ["b c d"], 3) == [
        (4, {1, 2, 3}, [0]),
        (3, set(), []),
    ]


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 600], ids=["one part", "several parts"]
)
def test_detects_injected_passages_among_edge_case_rows(spark, part_bytes):
    rng = Random(5)
    passages = [generate_words(rng, 25) for _ in range(8)]
    items = [(n, " ".join(passage)) for n, passage in enumerate(passages)]
    items += [
        items[0],
        (8, items[1][1]),
        (9, "ÇODE 字"),
        (10, None),
        (11, "!"),
        (None, "X"),
    ]
    items.append((12, LONG_TEXT[-80:]))
    texts = [
        ", ".join(
            generate_words(rng, rng.randint(0, 300)) + passage[:length] * 2
        ).upper()
        for passage in passages
        for length in (9, 10, 25)
    ]
    texts += [
        " ".join(passages[2] + passages[3] + ["gap"] + passages[4]),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = corpus.with_colliding_columns(
        make_documents(spark, texts), *CONTAMINATION_COLUMNS
    )
    actual = collect_sorted(
        detect_contamination(
            docs_df.union(docs_df), make_benchmark(spark, items), part_bytes=part_bytes
        )
    )
    corpus.assert_colliding_columns_preserved(actual)
    assert actual[::2] == actual[1::2]
    for row, (word_count, hit_positions, item_ids) in zip(
        actual[::2], corpus.brute_force_contamination(texts, items), strict=True
    ):
        spans = [range(span["start"], span["end"]) for span in row["hit_spans"]]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            word_count,
            len(hit_positions),
            item_ids,
        )
        assert set().union(*spans) == hit_positions and not any(
            span.stop in hit_positions for span in spans
        )
    assert actual[48]["hit_spans"] == [
        {"start": 0, "end": 50},
        {"start": 51, "end": 76},
    ]


def test_handles_empty_tables_and_string_item_ids(spark):
    benchmark_df = make_benchmark(spark, [("quiz-1", "a b")], "string")
    assert detect_contamination(
        make_documents(spark, ["A b"]), benchmark_df
    ).first().item_ids == ["quiz-1"]
    assert detect_contamination(make_documents(spark, []), benchmark_df).count() == 0
    assert detect_contamination(
        make_documents(spark, ["a b"]), benchmark_df.limit(0)
    ).first()[2:] == (2, 0, [], [])
