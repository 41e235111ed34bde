"""Test prompts, completions and loss masks for preference pairs. All chat turns are synthetic."""

from itertools import compress, takewhile
from random import Random

import pytest
from tokenizers import Tokenizer

from bidlens.functions.columns import create_literal_df
from bidlens.llm.preferences import ChatTemplate, format_preferences, collect_turns
from bidlens.llm.token_ids import tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import LONG_TEXT, collect_sorted

TURNS_TYPE = "array<struct<role string, text string>>"
END, END_ID = "<|endoftext|>", 50256


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("byte_bpe_50k.json")


def make_preference_pairs(spark, pairs):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    return create_literal_df(
        spark, rows, f"doc_id long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
    )


def render_turns(turns) -> str:
    return "".join(f"<|{role}|>\n{text}{END}" for role, text in turns)


def test_prompt_and_completion_reconstruct_each_conversation(spark, path):
    rng = Random(14)
    tokenizer = Tokenizer.from_file(path)

    def generate_turns() -> list[tuple]:
        roles = rng.choices(
            ["system", "user", "assistant"], [1, 4, 4], k=rng.randrange(4)
        )
        return [(role, rng.choice(["Yes.", "Yes. ", " né\n", ""])) for role in roles]

    pairs = [
        (prefix + generate_turns(), prefix + generate_turns())
        for prefix in (generate_turns() for _ in range(150))
    ]
    actual = collect_sorted(
        format_preferences(make_preference_pairs(spark, pairs), path)
    )
    for row, (chosen, rejected) in zip(actual, pairs, strict=True):
        prefix_len = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
        )
        parts = dict(
            prompt=chosen[:prefix_len],
            chosen=chosen[prefix_len:],
            rejected=rejected[prefix_len:],
        )
        responses = {
            p: "".join(t + END for r, t in parts[p] if r == "assistant") for p in parts
        }
        assert row["shared_turns"] == prefix_len
        assert row["usable"] == bool(responses["chosen"] and responses["rejected"])
        for part, turns in parts.items():
            assert (
                row[part]
                == tokenizer.decode(row[f"{part}_ids"], False)
                == render_turns(turns)
            )
        for part in ("chosen", "rejected"):
            ids = row[f"{part}_ids"]
            mask = row[f"{part}_mask"]
            assert len(ids) == len(mask)
            assert tokenizer.decode(list(compress(ids, mask)), False) == responses[part]


def test_handles_edge_case_rows_and_colliding_columns(spark, path):
    pairs = [
        (None, None),
        ([None, (None, None), ("assistant", END)], [("unknown", "")]),
        (
            [("user", "Hi"), ("assistant", LONG_TEXT)],
            [("user", "Hi"), ("assistant", "No")],
        ),
    ]
    pairs_df = corpus.with_colliding_columns(
        make_preference_pairs(spark, pairs), "prompt", "usable"
    )
    actual = collect_sorted(format_preferences(pairs_df.union(pairs_df), path))
    corpus.assert_colliding_columns_preserved(actual)
    null_row, injected_eos_row, long_row = actual[::2]
    assert actual[::2] == actual[1::2]
    assert (null_row["prompt"], null_row["chosen_ids"], null_row["usable"]) == (
        "",
        [],
        False,
    )
    assert (
        injected_eos_row["shared_turns"],
        injected_eos_row["chosen_ids"].count(END_ID),
    ) == (1, 1)
    assert (
        long_row["chosen"] == render_turns([("assistant", LONG_TEXT)])
        and long_row["usable"]
    )
    assert format_preferences(make_preference_pairs(spark, []), path).count() == 0


def test_applies_custom_chat_template(spark, path):
    template = ChatTemplate("### ", ": ", "\n", trained_roles=("bot",))
    pairs = [([("me", "Hi"), ("bot", "A")], [("me", "Hi"), ("bot", "B")])]
    row = format_preferences(
        make_preference_pairs(spark, pairs), path, template
    ).first()
    assert (row.prompt, row.rejected, sum(row.chosen_mask)) == (
        "### me: Hi\n",
        "### bot: B\n",
        2,
    )


def test_collect_turns_sorts_and_deduplicates(spark):
    rows = [(1, 1, "b", "x"), (1, 0, "a", None), (1, 1, "b", "x"), (1, None, "c", "y")]
    rows += [(1, 1, "a", "z"), (None, 0, "a", "")]
    turns_df = create_literal_df(
        spark, rows, "id long, turn int, role string, text string"
    )
    (actual,) = collect_turns(turns_df, ["id"]).collect()
    assert list(map(tuple, actual.turns)) == [
        ("c", "y"),
        ("a", None),
        ("a", "z"),
        ("b", "x"),
    ]
