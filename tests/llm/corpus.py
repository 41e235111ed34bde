"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bidlens.functions.columns import create_literal_df
from tests.support.graph_rules import components

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "ta", "wa", "ki", "ho"),
    "bb": ("sch", "ber", "ung", "ö", "pf", "zwe", "gr", "dt"),
    "cc": ("é", "qu", "oi", "eaux", "ç", "vy", "jè", "ill"),
}
# Placeholders for abusive words.
TOXIC_WORDS = ("blorgh", "snivvel", "grumpus")
LONG_TEXT = " ".join(f"w{n % 5003}" for n in range(300_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?! 42",
    "x",
    "x",
    "Ünï ÇODE 字 \x00 😀",
    "z" * 70_000,
    LONG_TEXT,
]
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "id",
    "count",
    "size",
    "weight",
    "_route",
    "label",
    "number",
    "a",
    "a.b`c",
)
TABLE_SCHEMAS = {
    "documents": dict(
        doc_id="int64", text="str", lang="str", source="str", n_chars="int64"
    ),
    "labels": dict(doc_id="int64", toxic="int32"),
    "benchmark": dict(item_id="int64", text="str"),
    "pages": dict(page_id="int64", url="str", html="str"),
    "embeddings": dict(vec_id="int64", embedding=pa.list_(pa.float32())),
}


def generate_words(rng: Random, count: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def insert_toxic_words(rng: Random, text: list[str], count: int = 3) -> list[str]:
    """Return a copy of `text` with toxic words inserted at random positions."""
    text = list(text)
    for _ in range(count):
        text.insert(rng.randint(0, len(text)), rng.choice(TOXIC_WORDS))
    return text


def make_documents(spark, texts):
    """Build a (doc_id, text) DataFrame from strings or word lists, with IDs starting at 0."""
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return create_literal_df(
        spark, enumerate(joined_texts), "doc_id long, text string"
    ).repartition(3)


def with_colliding_columns(df, *overwritten_columns: str):
    """Add `COLLIDING_COLUMNS` and uppercase variants of the columns an operator overwrites."""
    names = (*COLLIDING_COLUMNS, *map(str.upper, overwritten_columns))
    return df.select("*", *(F.lit("own").alias(name) for name in names))


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    """Assert that `COLLIDING_COLUMNS` are unchanged and column names are unique, ignoring case."""
    assert rows and all(
        row[name] == "own" for row in rows for name in COLLIDING_COLUMNS
    )
    assert len({name.lower() for name in rows[0]}) == len(rows[0])


def collect_sorted(df, *keys: str) -> list[dict]:
    """Collect rows as dicts, sorted by the given columns (`doc_id` by default)."""
    return (
        df.toArrow()
        .sort_by([(key, "ascending") for key in keys or ["doc_id"]])
        .to_pylist()
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def words(text: str | None) -> list[bytes]:
    """Split text into words using a regular expression."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each text's word count, matched word positions and sorted item IDs by brute force."""
    ids_by_ngram = {}
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - ngram_size, 0) + 1 if tokens else 0):
            ids_by_ngram.setdefault(
                tuple(tokens[start : start + ngram_size]), set()
            ).add(item_id)
    results, lengths = [], set(map(len, ids_by_ngram))
    for tokens in map(words, texts):
        spans = [(i, i + n) for n in lengths for i in range(len(tokens) - n + 1)]
        matches = {
            range(a, b): ids
            for a, b in spans
            if (ids := ids_by_ngram.get(tuple(tokens[a:b])))
        }
        results.append(
            (
                len(tokens),
                set().union(*matches),
                sorted(set().union(*matches.values()) - {None}),
            )
        )
    return results


def count_shingles(text: str | None) -> Counter:
    """Count the occurrences of each five-word shingle in a text."""
    tokens = words(text)
    return Counter(
        tuple(tokens[i : i + 5]) or text or "" for i in range(max(len(tokens) - 4, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    """Compute weighted Jaccard similarity: sum of minimum counts over sum of maximum counts."""
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_duplicate_clusters(texts: list[str | None]) -> list[int]:
    """Return the lowest index in each text's cluster, comparing all pairs of similar size."""
    bags = [
        Counter({hash(shingle): n for shingle, n in count_shingles(text).items()})
        for text in texts
    ]
    sizes = [bag.total() for bag in bags]
    edges = [
        (a, b)
        for a, b in combinations(range(len(bags)), 2)
        if 0.8 <= sizes[a] / sizes[b] <= 1.25
        and weighted_jaccard(bags[a], bags[b]) >= 0.8
    ]
    cluster_ids = {
        node: min(component) for component in components(edges) for node in component
    }
    return [cluster_ids.get(n, n) for n in range(len(bags))]
