"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
from collections.abc import Sequence
from functools import cached_property, partial
from itertools import batched
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bidlens.llm.arrays import build_binary_array, lengths_to_offsets

ID_BYTES = 4
CHUNK_BYTES = 1 << 21
_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 256
# A tokenizer ignores whitespace if encoding this text whole and word by word gives the same ids.
_WHITESPACE_PROBE = " One two,  three's\n\n4\t(five) é\r\n\v\f六 . "
# Likewise, a punctuation mark is a word boundary if spaces between these parts don't change the ids.
_MARK_PROBE = ("One", "{0} two", "{0}s", "{0}{0}x", "{0}4 it's", "{0}é")
_LETTER, _MARK = 1, 2


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("pass the folder of the tokenizer files or set TOKENIZER_DIR")
    return str(Path(directory, name))


class Encoder:
    """Encodes texts as little-endian uint32 token ids without adding special tokens.

    The tokenizer file is read at construction and serialized with the encoder. If `plain` is set,
    special token strings inside a text are encoded as ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        self._definition = Path(path).read_text("utf-8")
        self._plain = plain
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text; works best on batches of about `CHUNK_BYTES`.

        If the tokenizer ignores whitespace, texts can be encoded word by word. Words repeat so
        often that a bounded cache saves most of the work.
        """
        if not self._ignores_spacing:
            return self._encode_whole(texts)
        words = pc.ascii_split_whitespace(self._with_marks_apart(texts))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _with_marks_apart(self, texts: Sequence[bytes]) -> pa.StringArray:
        """Insert a space before word-ending punctuation so that each word is cached only once."""
        data = b"".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        kinds = np.frombuffer(data.translate(self._byte_kinds), np.uint8)
        boundaries = np.flatnonzero((kinds[:-1] == _LETTER) & (kinds[1:] == _MARK)) + 1
        spaced_data = np.insert(np.frombuffer(data, np.uint8), boundaries, ord(" "))
        return build_binary_array(
            spaced_data, offsets + np.searchsorted(boundaries, offsets)
        ).cast(pa.string())

    def _ids_of(self, unique_words: pa.StringArray) -> pa.BinaryArray:
        positions = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_hits = np.flatnonzero(positions >= 0)
        cache_indices[positions[cache_hits]] = cache_hits
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget_rare_words()
        return ids

    def _forget_rare_words(self) -> None:
        """Evict the least frequently used words from the cache.

        Usage counts decay so that the cache adapts when the corpus language changes.
        """
        keep_indices = np.sort(
            np.argsort(-self._uses, kind="stable")[: _REMEMBERED_WORDS * 3 // 4]
        )
        self._words, self._ids = self._words.take(keep_indices), self._ids.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices] * 0.9

    def _encode_whole(self, texts: Sequence[bytes]) -> list[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [
            np.array(encode([text.decode()])[0].ids, "<u4").tobytes() for text in texts
        ]

    def _encode_words(self, words: Sequence[str]) -> pa.BinaryArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return build_binary_array(
            np.array(encoding.ids, "<u4"), offsets * ID_BYTES
        ).cast(pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain
        return tokenizer

    @cached_property
    def _byte_kinds(self) -> bytes:
        """Lookup table classifying each byte as a letter, word-boundary punctuation or neither."""
        added_token_chars = "".join(
            x.content for x in self._tokenizer.get_added_tokens_decoder().values()
        )
        kinds = dict.fromkeys(ascii_letters, _LETTER)
        for char in set(punctuation) - set(added_token_chars):
            probes = [sep.join(_MARK_PROBE).format(char).encode() for sep in ("", " ")]
            if len(set(self._encode_whole(probes))) == 1:
                kinds[char] = _MARK
        return bytes(kinds.get(chr(byte), 0) for byte in range(256))

    @cached_property
    def _ignores_spacing(self) -> bool:
        per_word_ids = b"".join(
            self._encode_words(_WHITESPACE_PROBE.split()).to_pylist()
        )
        return self._encode_whole([_WHITESPACE_PROBE.encode()]) == [per_word_ids]
