"""Tests that transducer token counts exactly match the tokenizers library."""

import sys
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidlens.llm import transducers
from bidlens.llm.token_counts import TokenCounter, count_tokens
from bidlens.llm.token_ids import tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, collect_sorted

FRAGMENTS = [
    *"'''stmdrvell  \n\t\x1c\x85\xa0Aé字1²!.́😀",
    "<|endoftext|>",
    "<|endof",
    " the",
    "ing",
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def assert_counted_right(path):
    counter = TokenCounter(path)
    tokenizer = Tokenizer.from_file(path)

    def assert_counts_match(texts: list[str]) -> None:
        expected = [
            len(ids) for ids in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert counter.count([text.encode() for text in texts]).to_pylist() == expected

    return assert_counts_match


@given(st.lists(st.text("abc", max_size=2), max_size=40))
def test_prefix_scan_preserves_operand_order(parts):
    prefixes = transducers.prefix_scan(np.array(parts, object), np.add)
    assert prefixes.tolist() == ["".join(parts[: n + 1]) for n in range(len(parts))]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_handles_contractions_whitespace_and_special_tokens(
    assert_counted_right, texts
):
    assert_counted_right(texts)


def test_handles_pretokens_spanning_multiple_chunks(assert_counted_right):
    rng = Random(16)
    patterns = ["a", "-", "=", " ", "\n", "0", "ha", "abc", "字", "ÃÂ", "=-", "😀"]
    runs = [
        prefix + pattern * n
        for prefix in ("", " ")
        for pattern in patterns
        for n in (15, 16, 17, 999)
    ]
    alphabets = ("ab", "etaoinshr", "0123456789", "-=_*#.", "的一是不了人")
    assert_counted_right(
        [*runs, *("".join(rng.choices(alphabet, k=5000)) for alphabet in alphabets)]
    )


def test_handles_characters_across_unicode_range(assert_counted_right):
    code_points = [
        *range(0x800),
        *range(0x800, 0xD800, 29),
        *range(0xE000, sys.maxunicode, 211),
    ]
    assert_counted_right([f"a{c}{c} 1{c} {c}!" for c in map(chr, code_points)])


def test_counts_are_correct_after_transition_cache_eviction(
    assert_counted_right, monkeypatch
):
    monkeypatch.setattr(transducers, "_KEPT_TRANSITIONS", 5)
    for text in ("internationalisation", "international nationalisations"):
        assert_counted_right([text])


def test_handles_edge_case_rows_and_colliding_columns(spark, path):
    docs_df = corpus.with_colliding_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "n_tokens"
    )
    actual = collect_sorted(count_tokens(docs_df.union(docs_df), path))
    corpus.assert_colliding_columns_preserved(actual)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    tokenizer = Tokenizer.from_file(path)
    expected = [(len(text.encode()), len(tokenizer.encode(text))) for text in texts]
    assert [(row["n_bytes"], row["n_tokens"]) for row in actual[::2]] == expected
    assert actual[::2] == actual[1::2]
    assert count_tokens(make_documents(spark, []), path).count() == 0


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="normalises text"):
        TokenCounter(tokenizer_path("word_bpe_49k.json"))
