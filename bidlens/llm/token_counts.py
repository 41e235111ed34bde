"""Compute exact token counts with a tokenizer compiled to finite-state transducers."""

import json
import re
import sys
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from bidlens.functions.columns import alias_columns
from bidlens.llm.arrays import build_binary_array, lengths_to_offsets, segment_sums
from bidlens.llm.frames import column, make_text_udf, with_struct_fields
from bidlens.llm.transducers import Kind, PieceTokenCounter, PreTokenizer

# A sentinel byte that never occurs in UTF-8. It precedes each text and replaces each special token.
# Like a special token, it ends the preceding piece and counts as one token.
_TEXT_SEPARATOR = b"\xff"
_SPECIAL_CHARACTER_KINDS = {
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
    "'": Kind.QUOTE,
    " ": Kind.SPACE,
    _TEXT_SEPARATOR.decode(errors="surrogateescape"): Kind.BORDER,
}
_UNCLASSIFIED = 255


def count_tokens(
    docs_df: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add `n_bytes`, the UTF-8 byte length of the text, and `n_tokens`.

    The file must define a byte-level BPE tokenizer for the `tokenizers` library. Counts match the
    library's output without added special tokens, truncation or padding. A special token string
    inside a text counts as one token. Tokens are never materialized and no shuffle is needed.

    A null text is treated as empty, so both counts are 0. Texts are not truncated, duplicate rows
    are preserved, and empty input returns an empty result. Existing columns with the two output
    names are overwritten.
    """
    counter = TokenCounter(tokenizer_file)
    count_udf = make_text_udf(
        docs_df.sparkSession, counter.count, pa.int64(), portion_bytes=1 << 21
    )
    text = F.coalesce(column(text_column), F.lit(""))
    counts = alias_columns(
        n_bytes=F.octet_length(text).cast("long"), n_tokens=count_udf(text)
    )
    return with_struct_fields(docs_df, F.struct(*counts))


class TokenCounter:
    """Counts tokens for one tokenizer file, compiling its transducers lazily in each process."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text("utf-8"))
        byte_decoder = _byte_alphabet()
        if unsupported := _find_unsupported_features(config, byte_decoder):
            raise ValueError(
                f"{tokenizer_file} cannot be compiled: {', '.join(unsupported)}"
            )
        merges = (
            x.split(" ") if isinstance(x, str) else x for x in config["model"]["merges"]
        )
        self._merges = [
            tuple(x.translate(byte_decoder).encode("latin-1") for x in m)
            for m in merges
        ]
        added_tokens = sorted(
            (x["content"] for x in config["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile(
            "|".join(map(re.escape, added_tokens)).encode() or _TEXT_SEPARATOR
        )

    def count(self, texts: Sequence[bytes]) -> pa.Int64Array:
        """Return the token count of each UTF-8 text."""
        texts = [self._special.sub(_TEXT_SEPARATOR, text) for text in texts]
        data = _TEXT_SEPARATOR.join([b"", *texts, b""])
        starts = np.frombuffer(data, np.uint8) >> 6 != 2
        starts[starts] = self._splitter.piece_starts(self._kinds_of(data))
        starts = np.flatnonzero(starts)
        pieces = build_binary_array(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        token_counts = self._pieces.count(pieces.dictionary)[pieces.indices.to_numpy()]
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        return pa.array(
            segment_sums(token_counts, np.searchsorted(starts, text_offsets)) - 1
        )

    def _kinds_of(self, data: bytes) -> np.ndarray:
        utf32 = data.decode(errors="surrogateescape").encode(
            "utf-32-le", "surrogatepass"
        )
        code_points = np.frombuffer(utf32, np.uint32)
        kinds = self._kinds.take(code_points)
        unclassified = np.unique(code_points[kinds == _UNCLASSIFIED])
        self._kinds[unclassified] = [
            _classify_character(chr(code_point)) for code_point in unclassified
        ]
        return self._kinds.take(code_points) if len(unclassified) else kinds

    @cached_property
    def _kinds(self) -> np.ndarray:
        kinds = np.full(sys.maxunicode + 1, _UNCLASSIFIED, np.uint8)
        for characters, kind in _SPECIAL_CHARACTER_KINDS.items():
            kinds[list(map(ord, characters))] = kind
        return kinds

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer()

    @cached_property
    def _pieces(self) -> PieceTokenCounter:
        return PieceTokenCounter(self._merges)


def _classify_character(character: str) -> Kind:
    """Classify a character by probing `tokenizers`, whose Unicode version may not match Python's."""
    for prefix, kind in (("a", Kind.LETTER), ("1", Kind.DIGIT), ("!", Kind.SIGN)):
        if (
            len(ByteLevel(add_prefix_space=False).pre_tokenize_str(prefix + character))
            == 1
        ):
            return kind
    return Kind.WHITE


def _byte_alphabet() -> dict[int, int]:
    """Map the code points used in byte-level vocabularies back to bytes.

    Printable non-space bytes represent themselves; the rest use code points starting at 256.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return dict(zip(printable, printable)) | dict(enumerate(remapped, 256))


def _find_unsupported_features(config: dict, alphabet: dict[int, int]) -> list[str]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    merge_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_options = ("single_word", "lstrip", "rstrip")
    checks = {
        "it is not BPE over all bytes": (
            model["type"] != "BPE"
            or any(chr(code_point) not in model["vocab"] for code_point in alphabet)
        ),
        "it normalises text": config["normalizer"],
        "it splits text in another way": pre_tokenizer.get("type") != "ByteLevel"
        or not is_standard_split,
        "it has merge options": any(map(model.get, merge_options)),
        "its added tokens have matching options": any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        ),
    }
    return [reason for reason, failed in checks.items() if failed]
