"""Preference pairs for training: a shared prompt and two completions with loss masks."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bidlens.functions.columns import alias_columns
from bidlens.llm.arrays import lengths_to_offsets, chunk_slices
from bidlens.llm.frames import column, columns_except, broadcast_value
from bidlens.llm.token_ids import ID_BYTES, CHUNK_BYTES, Encoder

_PREFERENCE_FIELDS = ("prompt", "chosen", "rejected")
_ENCODED_TYPE = pa.struct({"ids": pa.list_(pa.int32()), "mask": pa.list_(pa.bool_())})


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `before_role` + role + `after_role` + text + `after_text`.

    Loss is computed on the text and `after_text` of turns whose role is in `trained_roles`.
    """

    before_role: str = "<|"
    after_role: str = "|>\n"
    after_text: str = "<|endoftext|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        prefix, separator, suffix = map(
            F.lit, (self.before_role, self.after_role, self.after_text)
        )
        rendered = F.transform(
            turns, lambda t: F.concat(prefix, t["role"], separator, t["text"], suffix)
        )
        return F.array_join(rendered, "")


def collect_turns(
    df: DataFrame, keys: Sequence[str], order_column: str = "turn"
) -> DataFrame:
    """Aggregate rows with `role` and `text` columns into one `turns` array per conversation.

    Turns are sorted by `order_column`, nulls first, with ties broken by role and text. Duplicate
    rows and rows with a null key are dropped.
    """
    turn_struct = F.struct(column(order_column).alias("place"), "role", "text")
    turns = F.transform(
        F.array_sort(F.collect_set(turn_struct)), lambda turn: turn.dropFields("place")
    )
    return (
        df.dropna(subset=list(keys))
        .groupBy(*map(column, keys))
        .agg(turns.alias("turns"))
    )


def format_preferences(
    pairs: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
    chosen_column: str = "chosen",
    rejected_column: str = "rejected",
) -> DataFrame:
    """Split two conversations, each an array of (role, text), into a prompt and two completions.

    The prompt is their longest common prefix of turns, rendered and tokenised once. The
    conversation columns are replaced with:

    - `shared_turns`, the length of that prefix;
    - the texts `prompt`, `chosen` and `rejected`, with `prompt_ids`, `chosen_ids`, `rejected_ids`;
    - `chosen_mask` and `rejected_mask`, true for each completion token included in the loss;
    - `usable`, true if both completions have at least one such token.

    Markers, roles and texts are tokenised separately, so no token crosses a mask boundary. Special
    token strings inside a role or text are treated as plain text. No shuffle is required.

    Null conversations and null texts are treated as empty, null turns are skipped, and null roles
    default to the template's `missing_role`. Identical conversations have empty completions and are
    not usable. Nothing is truncated, duplicate rows are preserved, and empty input gives empty
    output. Existing columns with the output names are overwritten.
    """
    encoder = broadcast_value(
        pairs.sparkSession, _TurnEncoder(tokenizer_file, template)
    )

    @F.arrow_udf(from_arrow_type(_ENCODED_TYPE))
    def encode(conversations: pa.Array) -> pa.Array:
        return encoder.value.encode(conversations)

    new_columns = {"shared_turns": F.col("shared")}
    new_columns |= {
        field: template.render(F.col(field)) for field in _PREFERENCE_FIELDS
    }
    new_columns |= {
        f"{field}_ids": F.col(f"encoded_{field}.ids") for field in _PREFERENCE_FIELDS
    }
    new_columns |= {
        f"{field}_mask": F.col(f"encoded_{field}.mask")
        for field in _PREFERENCE_FIELDS[1:]
    }
    has_loss_tokens = [
        F.array_contains(new_columns[f"{field}_mask"], True)
        for field in _PREFERENCE_FIELDS[1:]
    ]
    new_columns["usable"] = has_loss_tokens[0] & has_loss_tokens[1]

    normalized = pairs.select(
        F.struct(
            *columns_except(pairs, [chosen_column, rejected_column, *new_columns])
        ).alias("row"),
        _normalize_turns(column(chosen_column), template).alias("a"),
        _normalize_turns(column(rejected_column), template).alias("b"),
    )
    turn_matches = "array_append(zip_with(a, b, (one, other) -> one <=> other), false)"
    split = normalized.withColumn(
        "shared", F.expr(f"int(array_position({turn_matches}, false)) - 1")
    )
    split = split.selectExpr(
        "row",
        "shared",
        "slice(a, 1, shared) AS prompt",
        "slice(a, shared + 1, size(a) - shared) AS chosen",
        "slice(b, shared + 1, size(b) - shared) AS rejected",
    )
    encoded = split.withColumns(
        {f"encoded_{field}": encode(field) for field in _PREFERENCE_FIELDS}
    )
    return encoded.select("row.*", *alias_columns(**new_columns))


def _normalize_turns(turns: Column, template: ChatTemplate) -> Column:
    def normalize_turn(turn: Column) -> Column:
        role = F.coalesce(F.make_valid_utf8(turn["role"]), F.lit(template.missing_role))
        text = F.coalesce(F.make_valid_utf8(turn["text"]), F.lit(""))
        return F.struct(*alias_columns(role=role, text=text))

    return F.transform(F.array_compact(F.coalesce(turns, F.array())), normalize_turn)


class _TurnEncoder:
    """Tokenises conversations using a chat template."""

    def __init__(self, tokenizer_file: str, template: ChatTemplate):
        markers = (template.before_role, template.after_role, template.after_text)
        self._markers = Encoder(tokenizer_file).encode(
            [marker.encode() for marker in markers]
        )
        self._plain = Encoder(tokenizer_file, plain=True)
        self._trained_roles = template.trained_roles

    def encode(self, conversations: pa.ListArray) -> pa.StructArray:
        """Return the token ids and loss mask for each conversation."""
        roles, texts = conversations.flatten().flatten()
        prefix, separator, suffix = self._markers
        segments, segment_mask = [], []
        for role, role_ids, text_ids in zip(
            roles.to_pylist(), self._ids(roles), self._ids(texts)
        ):
            segments += [prefix + role_ids + separator, text_ids + suffix]
            segment_mask += [False, role in self._trained_roles]
        lengths = np.array([len(ids) // ID_BYTES for ids in segments], np.int64)
        turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
        offsets = lengths_to_offsets(lengths)[2 * turn_offsets].astype(np.int32)
        ids = np.frombuffer(b"".join(segments), "<i4")
        mask = np.array(segment_mask, bool).repeat(lengths)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in (ids, mask)
        ]
        return pa.StructArray.from_arrays(list_arrays, type=_ENCODED_TYPE)

    def _ids(self, strings: pa.Array) -> list[bytes]:
        raw = strings.cast(pa.binary())
        batches = chunk_slices(raw, CHUNK_BYTES)
        return [
            ids
            for batch in batches
            for ids in self._plain.encode(raw[batch].to_pylist())
        ]
