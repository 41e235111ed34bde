"""Shared NumPy helpers for operator tasks: hashing, ragged arrays and tokenization."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length) for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the 64-bit integers between consecutive offsets. Empty segments sum to 0."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def build_list_array(
    list_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group `values` into `num_lists` lists. The values must be sorted by `list_indices`."""
    offsets = np.searchsorted(list_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy array of the slices of `data` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each at most `chunk_bytes` plus one text in size.

    Each text counts as at least 1 KiB to account for per-text working memory.
    """
    starts = lengths_to_offsets(
        np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1024)
    )[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // chunk_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def release_unused_memory() -> None:
    """Release unused Arrow pool memory so reused workers do not retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class TokenizedTexts:
    """A batch of UTF-8 texts tokenized into words, indexed consecutively across the batch.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Text `i` contains the word indices from `first[i]` up to, but excluding, `first[i + 1]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = self._edges[0::2].copy()
        self.lengths = self._edges[1::2] - self.starts
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def spellings(self, word_indices: np.ndarray) -> pa.LargeBinaryArray:
        """Return the normalized bytes of the given words."""
        words_and_separators = build_binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_separators.take(2 * word_indices)

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a zero-padded little-endian integer."""
        return self._load(self.starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word."""
        hashes = mix64(self.heads)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        byte_offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = self._load(
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += segment_sums(
            mix64(blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(extra_blocks),
        )
        return hashes

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
