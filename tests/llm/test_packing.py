"""Test that dominance reduction preserves optimality and documents round-trip through packing."""

from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidlens.functions.columns import create_literal_df
from bidlens.llm import frames, token_ids
from bidlens.llm.bin_packing import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from bidlens.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from bidlens.llm.token_ids import Encoder, tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_words,
)

FRAGMENTS = [
    "a",
    "Σ",
    "'s",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "́",
    "1",
    "!",
    "<|endoftext|>",
    "İ",
]
FRAGMENTS += ["s", "'", "'ll", ".", "=", "\u0338", "<|", "endoftext", "|>", "Q,", "é"]


@cache
def fewest_bins(items: tuple[int, ...], capacity: int, free_space: int = 0) -> int:
    def min_bins_starting_with(i: int) -> int:
        remaining = items[:i] + items[i + 1 :]
        fits = items[i] <= free_space
        return (not fits) + fewest_bins(
            remaining, capacity, (free_space if fits else capacity) - items[i]
        )

    return min(map(min_bins_starting_with, range(len(items))), default=0)


def count_packed_items(packing) -> Counter:
    return sum(
        (Counter({size: n * b.count}) for b in packing for size, n in b.contents),
        Counter(),
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(3, 30), max_size=9) | st.lists(st.integers(7, 14), max_size=9)
)
def test_dominance_reduction_preserves_optimality(items):
    fixed_bins, remaining = reduce_by_dominance(Counter(items), 30)
    assert count_packed_items(fixed_bins) + remaining == Counter(items) and all(
        bins.room >= 0 for bins in fixed_bins
    )
    total_bins = sum(bins.count for bins in fixed_bins) + fewest_bins(
        tuple(sorted(remaining.elements())), 30
    )
    assert total_bins == fewest_bins(tuple(sorted(items)), 30)


@pytest.mark.parametrize(
    ("items", "first"),
    [([95, 10], [95]), ([60, 40, 5, 5, 5], [60, 40]), ([50, 26, 22, 20], [50, 26, 22])],
)
def test_dominance_reduction_fixes_bins_of_up_to_three_items(items, first):
    assert count_packed_items(
        reduce_by_dominance(Counter(items), 100)[0][:1]
    ) == Counter(first)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    free_spaces = []
    for item in sorted(items, reverse=True):
        space = min((space for space in free_spaces if space >= item), default=20)
        free_spaces = list((Counter(free_spaces) - Counter([space])).elements()) + [
            space - item
        ]
    packing = best_fit_decreasing(Counter(items), 20)
    assert sorted(bins.room for bins in packing for _ in range(bins.count)) == sorted(
        free_spaces
    )
    assert count_packed_items(packing) == Counter(items)


def test_trillion_chunk_plan_is_compact_with_little_padding():
    rng = Random(12)
    histogram = {size: rng.randrange(10**12 // (size + 300)) for size in range(1, 2049)}
    packing = pack_histogram(histogram, 2048)
    assert sum(len(bins.contents) for bins in packing) < 20_000
    assert sum(b.count * b.room for b in packing) < 0.002 * sum(
        b.count * 2048 for b in packing
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_despite_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 20)
    encoder = Encoder(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    @settings(deadline=None, max_examples=300)
    @example([])
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
    def assert_ids_match(texts):
        actual = [
            np.frombuffer(ids, "<u4")
            for ids in encoder.encode([t.encode() for t in texts])
        ]
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [ids.tolist() for ids in actual] == [
            encoding.ids for encoding in expected
        ]

    assert_ids_match()


def test_repeated_word_is_tokenized_once_regardless_of_trailing_punctuation(
    monkeypatch,
):
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 40)
    encoder = Encoder(tokenizer_path("word_bpe_49k.json"))
    encode_counts = Counter()
    encoder.encode([b"early%d" % n for n in range(100)])
    encode_words = encoder._encode_words
    monkeypatch.setattr(
        encoder, "_encode_words", lambda x: encode_counts.update(x) or encode_words(x)
    )
    for n, punctuation in enumerate(".,;:!?" * 10):
        encoder.encode([f"common{punctuation} rare{n} other{n}".encode()])
    assert encode_counts["common"] == 1 and "common," not in encode_counts


def test_documents_round_trip_through_packed_sequences(spark, scattered, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    rng = Random(13)
    path = tokenizer_path("word_bpe_49k.json")
    texts = [" ".join(generate_words(rng, rng.randint(1, 200))) for _ in range(80)]
    texts += ["a " * 255, "a " * 256, *EDGE_CASE_TEXTS]
    docs_df = corpus.with_colliding_columns(
        make_documents(spark, texts), "length", "ids", "offset"
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(docs_df.union(docs_df), path, 256, end_id=7), 256
    )
    chunks = collect_sorted(packed_df, "doc_id", "piece")
    corpus.assert_colliding_columns_preserved(chunks)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = Tokenizer.from_file(path).encode_batch([text or "" for text in texts])
    for copy_chunks in (chunks[::2], chunks[1::2]):
        reconstructed = [[] for _ in texts]
        for chunk in copy_chunks:
            ids = np.frombuffer(sequences[chunk["sequence_id"]].ids, "<u4")
            assert (
                chunk["start"]
                == len(reconstructed[chunk["doc_id"]])
                == 256 * chunk["piece"]
            )
            reconstructed[chunk["doc_id"]] += ids[chunk["offset"] :][
                : chunk["length"]
            ].tolist()
        assert reconstructed == [[*encoding.ids, 7] for encoding in expected]
    sizes = [len(row.ids) // 4 for row in sequences.values()]
    assert sorted(sequences) == list(range(len(sizes))) and max(sizes) == 256
    assert len({(chunk["sequence_id"], chunk["offset"]) for chunk in chunks}) == len(
        chunks
    )
    assert len(sizes) <= sum(sizes) / 256 + 5


def test_packing_is_independent_of_partitioning_and_requires_valid_lengths(spark):
    rows = [
        (None, 0, 3),
        *((n, 0, size) for n, size in enumerate([None, 0, *[3, 4, 10] * 9])),
    ]
    chunks_df = create_literal_df(spark, rows, "doc_id long, piece int, length int")
    first, second = (
        collect_sorted(pack_chunks(chunks_df.repartition(n), 10)) for n in (1, 5)
    )
    assert first == second
    assert [row["sequence_id"] is None for row in first] == [True] * 2 + [False] * 28
    with pytest.raises(ValueError, match="9 pieces are longer"):
        pack_chunks(chunks_df, 9)


def test_handles_empty_table(spark):
    chunks_df = tokenize_and_chunk(
        make_documents(spark, []), tokenizer_path("word_bpe_49k.json")
    )
    assert assemble_sequences(pack_chunks(chunks_df)).count() == 0
