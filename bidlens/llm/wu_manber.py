"""Wu-Manber multi-pattern matching over word sequences.

Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), applied to words instead of
characters. Texts are split into lanes whose cursors advance in one vectorized numpy operation.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidlens.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    build_list_array,
    parent_indices,
    concat_ranges,
)

_LANE_WORDS = 128
_MAX_BLOCK_WORDS = 3
_HALF_BITS = np.uint64(32)


class NgramMatcher:
    """Matches the items' n-grams of `window` words. Shorter items are matched in full."""

    def __init__(self, item_ids: pa.Array, texts: Sequence[bytes], window: int):
        words = TokenizedTexts(texts)
        encoded = words.spellings(np.arange(len(words))).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        hashes = np.zeros(len(encoded.dictionary), np.uint64)
        hashes[word_ids] = words.hashes
        self._item_ids = item_ids
        # The shortest pattern limits the maximum shift, so build separate tables per length.
        self._tables = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[items] - length + 1
            all_ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)
            patterns = all_ngrams[concat_ranges(words.first[items], ngram_counts)]
            self._tables.append(
                _PatternTables(
                    patterns, np.repeat(items, ngram_counts), encoded.dictionary, hashes
                )
            )

    @property
    def result_type(self) -> pa.StructType:
        """The Arrow type of the array returned by `search`."""
        positions_type = pa.list_(pa.int32())
        ids_type = pa.list_(self._item_ids.type)
        return pa.struct(
            {"n_words": pa.int64(), "hit_words": positions_type, "item_ids": ids_type}
        )

    def search(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return the word count, matched word positions and matched item IDs for each text."""
        words = TokenizedTexts(texts)
        hits = np.zeros(len(words), bool)
        pairs = [np.zeros(0, np.int64)]
        for tables in self._tables:
            starts, patterns = tables.occurrences(words)
            for offset in range(tables.length):
                hits[starts + offset] = True
            text_idx, pattern_idx = _unpack_pairs(
                np.unique(_pack_pairs(words.text_of(starts), patterns))
            )
            match_idx, items = tables.items_of(pattern_idx)
            pairs.append(_pack_pairs(text_idx[match_idx], items))
        text_idx, item_idx = _unpack_pairs(np.unique(np.concatenate(pairs)))
        item_ids = build_list_array(text_idx, self._item_ids.take(item_idx), len(texts))
        hits = np.flatnonzero(hits)
        text_idx = words.text_of(hits)
        positions = build_list_array(
            text_idx, pa.array(hits - words.first[text_idx], pa.int32()), len(texts)
        )
        return pa.StructArray.from_arrays(
            [words.counts, positions, item_ids], type=self.result_type
        )


class _PatternTables:
    """The shift table and the suffix buckets for patterns of one length."""

    def __init__(
        self,
        patterns: np.ndarray,
        items: np.ndarray,
        vocabulary: pa.Array,
        hashes: np.ndarray,
    ):
        self.length = patterns.shape[1]
        self._vocabulary = vocabulary
        self._patterns, pattern_idx = np.unique(patterns, axis=0, return_inverse=True)
        self._owners, self._items = _unpack_pairs(
            np.unique(_pack_pairs(pattern_idx, items))
        )
        self._block = min(_MAX_BLOCK_WORDS, (self.length + 1) // 2)
        table_bits = max(16, len(self._patterns).bit_length() + 4)
        self._unused_bits = np.uint64(64 - table_bits)

        def hash_block_at(start: int) -> np.ndarray:
            return _block_hash(
                [hashes[self._patterns[:, start + i]] for i in range(self._block)]
            )

        last_start = self.length - self._block
        self._shifts = np.full(1 << table_bits, min(last_start + 1, 255), np.uint8)
        for start in range(last_start + 1):
            self._shifts[hash_block_at(start) >> self._unused_bits] = min(
                last_start - start, 255
            )
        keys = _bucket_key(hash_block_at(last_start), hash_block_at(0))
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        starts = self._unskipped(words)
        suffixes = self._blocks(words, starts + self.length - self._block)
        query_idx, entry_idx = _find_matching_positions(
            self._keys, _bucket_key(suffixes, self._blocks(words, starts))
        )
        starts = starts[query_idx]
        patterns = self._by_key[entry_idx]
        candidate_words = words.spellings(
            (starts[:, None] + np.arange(self.length)).ravel()
        )
        is_equal = pc.equal(
            candidate_words, self._vocabulary.take(self._patterns[patterns].ravel())
        )
        is_match = (
            is_equal.to_numpy(zero_copy_only=False).reshape(-1, self.length).all(axis=1)
        )
        return starts[is_match], patterns[is_match]

    def items_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into `patterns`, item index) pairs for the items containing each pattern."""
        query_idx, entry_idx = _find_matching_positions(self._owners, patterns)
        return query_idx, self._items[entry_idx]

    def _unskipped(self, words: TokenizedTexts) -> np.ndarray:
        """Return the start positions of candidate n-grams, whose last block has a zero shift."""
        ngram_counts = np.maximum(words.counts - self.length + 1, 0)
        lane_counts = -(-ngram_counts // _LANE_WORDS)
        text_idx = parent_indices(lane_counts)
        cursor = words.first[text_idx] + _LANE_WORDS * concat_ranges(0, lane_counts)
        end = np.minimum(
            cursor + _LANE_WORDS, words.first[text_idx] + ngram_counts[text_idx]
        )
        candidates = [cursor[:0]]
        while len(cursor):
            suffixes = self._blocks(words, cursor + self.length - self._block)
            shifts = self._shifts[suffixes >> self._unused_bits]
            candidates.append(cursor[shifts == 0])
            cursor = cursor + np.maximum(shifts, 1)
            is_active = cursor < end
            cursor, end = cursor[is_active], end[is_active]
        return np.concatenate(candidates)

    def _blocks(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        return _block_hash([words.hashes[starts + i] for i in range(self._block)])


def _block_hash(word_hashes: list[np.ndarray]) -> np.ndarray:
    block = np.zeros_like(word_hashes[0])
    for hashes in word_hashes:
        block = (block + hashes) * GOLDEN_GAMMA
    return block


def _bucket_key(suffix: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """Build a sort key that buckets patterns by suffix hash, then orders them by prefix hash."""
    return suffix >> _HALF_BITS << _HALF_BITS | prefix >> _HALF_BITS


def _find_matching_positions(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) where `queries[i] == sorted_keys[j]`."""
    starts = np.searchsorted(sorted_keys, queries, "left")
    counts = np.searchsorted(sorted_keys, queries, "right") - starts
    return parent_indices(counts), concat_ranges(starts, counts)


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF
