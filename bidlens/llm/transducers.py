"""A byte-level BPE tokenizer as a cascade of two deterministic finite-state transducers.

The first pre-tokenizes text into pieces according to the tokenizer's split pattern. The second
reads the bytes of a piece, and each transition emits the number of tokens it finalizes.

Neither processes a text sequentially. Each input chunk is summarized by a state map from its entry
states to its exit states. Map composition is associative, so a parallel prefix scan over all chunks
gives the state and the token count at every chunk boundary.
"""

from collections.abc import Callable, Sequence
from enum import IntEnum
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidlens.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# The split pattern's character classes. The named letters come from 's 't 'm 'd 're 've and 'll.
Kind = IntEnum(
    "Kind", "LETTER STMD RV E L DIGIT SIGN QUOTE SPACE WHITE BORDER", start=0
)
_State = IntEnum(
    "_State", "START LETTERS DIGITS SIGNS SPACE WHITE QUOTE QUOTE_RV QUOTE_L", start=0
)
_START_TRANSITIONS = dict.fromkeys(Kind, _State.LETTERS) | {
    Kind.DIGIT: _State.DIGITS,
    Kind.SIGN: _State.SIGNS,
    Kind.QUOTE: _State.QUOTE,
    Kind.SPACE: _State.SPACE,
    Kind.WHITE: _State.WHITE,
    Kind.BORDER: _State.START,
}
_CONTRACTION_TRANSITIONS = {
    (_State.QUOTE, Kind.STMD): _State.START,
    (_State.QUOTE, Kind.RV): _State.QUOTE_RV,
    (_State.QUOTE, Kind.L): _State.QUOTE_L,
    (_State.QUOTE_RV, Kind.E): _State.START,
    (_State.QUOTE_L, Kind.L): _State.START,
}
_CUT_HERE, _CUT_ONE_BACK = 1, 2

_CHUNK_BYTES = 16
_KEPT_TRANSITIONS = 1 << 19
_COUNT_BITS = 12
_UNUSED = -1


def prefix_scan(
    items: np.ndarray, compose: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the inclusive prefix scan of `items` with linear work and logarithmic depth."""
    if len(items) < 2:
        return items
    scanned = np.empty_like(items)
    scanned[0] = items[0]
    scanned[1::2] = prefix_scan(compose(items[:-1:2], items[1::2]), compose)
    scanned[2::2] = compose(scanned[1:-1:2], items[2::2])
    return scanned


class PreTokenizer:
    r"""A transducer that implements the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

    It has few enough state maps to enumerate them and compose them with a lookup table.
    """

    def __init__(self):
        steps = [[_split_step(state, kind) for state in _State] for kind in Kind]
        kind_maps = [tuple(state for state, _ in row) for row in steps]
        maps = list(dict.fromkeys(kind_maps))
        for known_map in maps:
            maps += sorted(
                {
                    _compose_transitions(known_map, step) for step in kind_maps
                }.difference(maps)
            )
        map_ids = {state_map: n for n, state_map in enumerate(maps)}
        self._map_of_kind = np.array(
            [map_ids[state_map] for state_map in kind_maps], np.uint16
        )
        self._composed = np.array(
            [[map_ids[_compose_transitions(a, b)] for b in maps] for a in maps], "u2"
        )
        self._cuts = np.array(
            [[row[m[_State.START]][1] for row in steps] for m in maps], np.uint8
        )

    def piece_starts(self, kinds: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a piece. `kinds` must begin with `BORDER`."""
        n_maps = len(self._composed)
        prefix_maps = prefix_scan(
            self._map_of_kind.take(kinds),
            lambda a, b: self._composed.take(a * n_maps + b),
        )
        split_flags = self._cuts.take(prefix_maps[:-1] * len(Kind) + kinds[1:])
        starts = np.concatenate([[True], split_flags & _CUT_HERE > 0])
        starts[:-1] |= split_flags & _CUT_ONE_BACK > 0
        return starts


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _split_step(state: _State, kind: Kind) -> tuple[_State, int]:
    """Return the next state and the split flags for a character of the given kind."""
    initial_state = _START_TRANSITIONS[kind]
    whitespace_states = (_State.SPACE, _State.WHITE)
    continuation_state = (
        _State.SIGNS if initial_state == _State.QUOTE else initial_state
    )
    if (state, kind) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, kind], 0
    if state in (_State.QUOTE_RV, _State.QUOTE_L):
        next_state, split_flags = _split_step(_State.LETTERS, kind)
        return next_state, split_flags | _CUT_ONE_BACK
    if kind == Kind.BORDER:
        return initial_state, _CUT_HERE
    if state in whitespace_states and initial_state in whitespace_states:
        return initial_state, 0
    # The last whitespace character before a word is split from its run: a space is prefixed to
    # the word, and any other whitespace becomes its own piece.
    if state == _State.SPACE:
        return continuation_state, _CUT_ONE_BACK
    if state == _State.WHITE:
        return initial_state, _CUT_ONE_BACK | _CUT_HERE
    if continuation_state == (_State.SIGNS if state == _State.QUOTE else state):
        return continuation_state, 0
    return initial_state, _CUT_HERE


class MergeTransducer(dict):
    """A transition table for BPE merges, mapping (state, byte) to (next state, tokens emitted).

    A state is the pending input since the last final token boundary, one that further input cannot
    change. A boundary is final once it is shared by the tokenizations up to every position where
    an incomplete token may start. The state space is finite but large, so transitions are compiled
    lazily and cached.
    """

    def __init__(
        self, ranks: dict[tuple[bytes, bytes], int], token_prefixes: frozenset[bytes]
    ):
        super().__init__()
        self._ranks = ranks
        self._open_tokens = token_prefixes
        self._numbers = {b"": 0}
        self._pending = [b""]
        # For each state, the length of the last token of every prefix of its pending input.
        self._last_tokens = [()]

    def __missing__(self, key: int) -> int:
        state, byte = divmod(key, 256)
        text = self._pending[state] + bytes([byte])
        last_token_lengths = (*self._last_tokens[state], self._last_token(text))
        candidates = {
            pos for pos in range(len(text) + 1) if text[pos:] in self._open_tokens
        }
        while len(candidates) > 1:
            candidates.remove(rightmost := max(candidates))
            candidates.add(rightmost - last_token_lengths[rightmost - 1])
        boundary = candidates.pop()
        next_state = self._numbers.setdefault(text[boundary:], len(self._pending))
        if next_state == len(self._pending):
            self._pending.append(text[boundary:])
            self._last_tokens.append(last_token_lengths[boundary:])
        self[key] = next_state << _COUNT_BITS | _token_count(
            last_token_lengths[:boundary]
        )
        return self[key]

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and emitted token counts for a batch of states and symbols."""
        keys = (states * 256 + symbols).tolist()
        transitions = np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))
        return np.divmod(transitions, 1 << _COUNT_BITS)

    def flush(self, states: np.ndarray) -> np.ndarray:
        """Return the number of tokens each state emits at the end of a piece."""
        unique_states, inverse = np.unique(states, return_inverse=True)
        counts = [
            _token_count(self._last_tokens[state]) for state in unique_states.tolist()
        ]
        return np.array(counts, np.int64)[inverse]

    def _last_token(self, text: bytes) -> int:
        parts = [text[pos : pos + 1] for pos in range(len(text))]
        no_merge_rank = len(self._ranks)
        while ranks := [
            self._ranks.get(pair, no_merge_rank) for pair in pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == no_merge_rank:
                break
            pos = ranks.index(min_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return len(parts[-1])


def _token_count(last_token_lengths: Sequence[int]) -> int:
    count, end = 0, len(last_token_lengths)
    while end:
        count = count + 1
        end = end - last_token_lengths[end - 1]
    return count


class PieceTokenCounter:
    """Counts the tokens in each piece by composing the state maps of its chunks."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._open_tokens = frozenset(
            [b"", *(x[:n] for x in tokens for n in range(len(x)))]
        )
        self._machine = MergeTransducer(self._ranks, self._open_tokens)

    def count(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        """Return the number of tokens in each piece. Pieces must be non-empty."""
        if len(self._machine) > _KEPT_TRANSITIONS:
            self._machine = MergeTransducer(self._ranks, self._open_tokens)
        offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        n_chunks = -(-np.diff(offsets) // _CHUNK_BYTES)
        piece_ids = parent_indices(n_chunks)
        bounds = np.append(
            offsets[piece_ids] + _CHUNK_BYTES * concat_ranges(0, n_chunks), offsets[-1]
        )
        maps = self._state_maps(
            np.frombuffer(pieces.buffers()[2], np.uint8), bounds, piece_ids
        )
        emitted = prefix_scan(maps, _compose_maps)[:, 0, 1]
        return np.diff(emitted[lengths_to_offsets(n_chunks)[1:] - 1], prepend=0)

    def _state_maps(
        self, data: np.ndarray, bounds: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        """Map each (chunk, entry slot) to (the next chunk's entry slot, emitted token count).

        A chunk's entry states are the start state plus the previous chunk's possible exit states,
        added until a fixed point is reached. Identical chunks within a piece share entry states, so
        a long run of one pattern converges as quickly as a short one. The last chunk of a piece
        maps to the start state.
        """
        content_ids = (
            build_binary_array(data, bounds).dictionary_encode().indices.to_numpy()
        )
        _, unique_idx, inverse = np.unique(
            piece_ids << 32 | content_ids, return_index=True, return_inverse=True
        )
        non_final = np.flatnonzero(piece_ids[1:] == piece_ids[:-1])
        entries, exits, emitted = [], [], []
        frontier = np.zeros(len(unique_idx), np.int64)
        while (frontier != _UNUSED).any():
            exit_states, counts = self._run(
                data, bounds[unique_idx], bounds[unique_idx + 1], frontier
            )
            entries = [*entries, frontier]
            exits = [*exits, exit_states]
            emitted = [*emitted, counts]
            candidates = np.column_stack(exits)[inverse[non_final]]
            slots = np.where(candidates == _UNUSED, 0, _UNUSED)
            for slot, states in enumerate(entries):
                slots[candidates == states[inverse[non_final + 1], None]] = slot
            unseen = np.nonzero(slots == _UNUSED)
            frontier = np.full(len(unique_idx), _UNUSED)
            frontier[inverse[non_final[unseen[0]] + 1]] = candidates[unseen]

        maps = np.zeros((len(piece_ids), len(entries), 2), np.int64)
        maps[non_final, :, 0] = slots
        maps[:, :, 1] = np.column_stack(emitted)[inverse]
        final_states = np.column_stack(exits)[inverse]
        final_states[non_final] = _UNUSED
        maps[final_states != _UNUSED, 1] += self._machine.flush(
            final_states[final_states != _UNUSED]
        )
        return maps

    def _run(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        entry_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer byte by byte, vectorized over all chunks that have an entry state."""
        states = entry_states.copy()
        emitted = np.zeros(len(entry_states), np.int64)
        active = np.flatnonzero(entry_states != _UNUSED)
        for pos in range(_CHUNK_BYTES):
            active = active[starts[active] + pos < ends[active]]
            states[active], counts = self._machine.step(
                states[active], data[starts[active] + pos]
            )
            emitted[active] += counts
        return states, emitted


def _compose_maps(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    composed = second[np.arange(len(first))[:, None], first[:, :, 0]]
    composed[:, :, 1] += first[:, :, 1]
    return composed
