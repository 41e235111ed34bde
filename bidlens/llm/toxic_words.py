"""Score words by their log-odds in toxic versus clean texts, with Dirichlet priors.

Only words that are significantly more frequent in toxic text get their own score. Words too rare to
qualify are aggregated by stem, and all remaining words share one slightly negative default score.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    mix64,
    parent_indices,
    chunk_slices,
    release_unused_memory,
    segment_sums,
)
from bidlens.llm.frames import ship_package
from bidlens.scale.staging import stage_with_metrics

WHOLE_WORD = 0
_STEM_BYTES = (6, 5, 4)
# A toxic word needs this toxic-to-clean frequency ratio and must occur in multiple texts, which
# excludes words that are just the topic of one text.
_LEAST_RATIO, _LEAST_TEXTS = 8.0, 2
_CLASSES = ("toxic", "clean")
# For each word and class, track the occurrence count and 64-bit sketches of its texts and contexts
# (neighbouring words). Each context sketch samples 1 in N contexts and is used once the previous
# sketch saturates.
_SKETCH_SAMPLE_INTERVALS = {
    f"contexts_{interval}": interval for interval in (1, 16, 256, 4096)
}
_SKETCH_SATURATION_BITS = 61
_MERGE_AGGREGATES = {"uses": F.sum} | dict.fromkeys(
    ["texts", *_SKETCH_SAMPLE_INTERVALS], F.bit_or
)
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class Lexicon:
    """Sorted keys and their scores, for whole words and for each stem length in bytes."""

    entries: Mapping[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    ordinary: float = 0.0
    typical: float = 0.0

    def look_up(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of words matched exactly or, failing that, by longest stem."""
        scores = np.zeros(len(words))
        for length in filter(
            self.entries.__contains__, (*_STEM_BYTES[::-1], WHOLE_WORD)
        ):
            keys, values = self.entries[length]
            word_keys = (words.heads & _mask(length) if length else words.hashes).view(
                np.int64
            )
            candidates = np.flatnonzero(
                np.isin(_prefilter_hash(word_keys), _prefilter_hash(keys), kind="table")
            )
            positions = np.searchsorted(keys, word_keys[candidates]) % len(keys)
            is_match = keys[positions] == word_keys[candidates]
            scores[candidates[is_match]] = values[positions[is_match]]
        matched_indices = np.flatnonzero(scores)
        return matched_indices, scores[matched_indices]


def train_lexicon(labelled_df: DataFrame, prior: float) -> Lexicon:
    """Train a lexicon of word scores from (text, toxic) rows.

    The Dirichlet priors add `prior` pseudocounts per word, split between the classes in proportion
    to their sizes, so a word with no evidence has log-odds of 0. A word is counted once per distinct
    context (pair of neighbouring words), so duplicate texts add no evidence.
    """
    ship_package(labelled_df.sparkSession)
    texts_df = labelled_df.selectExpr(
        "binary(make_valid_utf8(coalesce(text, ''))) AS text", "toxic"
    )
    schema = f"key long, head long, toxic boolean, {', '.join(f'{x} long' for x in _MERGE_AGGREGATES)}"
    class_filters = dict(zip(_CLASSES, (F.col("toxic"), ~F.col("toxic"))))
    partial_counts_df = texts_df.mapInArrow(
        _count_words_in_batches, schema
    ).withColumns(
        {
            f"{c}_{x}": F.col(x) * in_class.cast("long")
            for c, in_class in class_filters.items()
            for x in _MERGE_AGGREGATES
        }
    )
    total_exprs = {label: f"sum(ceil({label}))" for label in _CLASSES}
    counts_df, totals = stage_with_metrics(
        _merge_counts(partial_counts_df), words="count(*)", **total_exprs
    )
    vocab_size = totals.pop("words")
    if not all(totals.values()):
        return Lexicon()

    toxic_fraction = totals["toxic"] / sum(totals.values())
    rates = {c: F.col(c) / totals[c] + prior / sum(totals.values()) for c in _CLASSES}
    # Correct for multiple testing: the largest G statistic among n neutral words is about 2 ln n.
    is_toxic = (
        (rates["toxic"] >= _LEAST_RATIO * rates["clean"])
        & (
            _g_statistic(*map(F.col, _CLASSES), toxic_fraction)
            >= 2 * math.log(vocab_size)
        )
        & (F.bit_count("toxic_texts") >= _LEAST_TEXTS)
    )
    entry_dfs = []
    for length in (WHOLE_WORD, *_STEM_BYTES):
        if length:
            stem = F.col("head").bitwiseAND(_mask(length))
            counts_df = _merge_counts(
                counts_df.filter(~is_toxic).withColumns({"key": stem, "head": stem})
            )
        entry_dfs.append(
            counts_df.filter(is_toxic).select(
                "key", *alias_columns(length=F.lit(length), **rates)
            )
        )
    table = reduce(DataFrame.union, entry_dfs).toArrow().sort_by("key")
    return _build_lexicon(*(values.to_numpy() for values in table.columns))


def _build_lexicon(
    keys: np.ndarray,
    lengths: np.ndarray,
    toxic_rates: np.ndarray,
    clean_rates: np.ndarray,
) -> Lexicon:
    if not len(keys):
        return Lexicon()
    scores = np.log(toxic_rates / clean_rates)
    entries = {
        n: (keys[lengths == n], scores[lengths == n])
        for n in np.unique(lengths).tolist()
    }
    toxic_remainder, clean_remainder = (
        1 - math.fsum(rates) for rates in (toxic_rates, clean_rates)
    )
    default_score = math.log(max(toxic_remainder, 0.01) / max(clean_remainder, 0.1))
    return Lexicon(
        entries, default_score, math.fsum(scores * toxic_rates) / math.fsum(toxic_rates)
    )


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    release_unused_memory()
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for is_toxic in (True, False):
            texts = batch["text"].filter(labels == is_toxic)
            for chunk in chunk_slices(texts, _CHUNK_BYTES):
                if len(words := TokenizedTexts(texts[chunk].to_pylist())):
                    yield _count_words(words, is_toxic)


def _count_words(words: TokenizedTexts, is_toxic: bool) -> pa.RecordBatch:
    text_indices = parent_indices(words.counts)
    same_text = text_indices[1:] == text_indices[:-1]
    contexts = np.zeros(len(words), np.uint64)
    contexts[1:] += words.hashes[:-1] * same_text
    contexts[:-1] += words.hashes[1:] * same_text * GOLDEN_GAMMA
    order = np.argsort(words.hashes)
    keys, contexts = words.hashes[order], mix64(contexts[order] + GOLDEN_GAMMA)
    group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))

    def build_sketch(hashes: np.ndarray, interval: int = 1) -> np.ndarray:
        bits = (hashes & np.uint64(interval - 1) == 0).astype(np.uint64) << (
            hashes >> np.uint64(58)
        )
        return np.bitwise_or.reduceat(bits, group_starts).view(np.int64)

    return pa.record_batch(
        {
            "key": keys[group_starts].view(np.int64),
            "head": words.heads[order[group_starts]].view(np.int64),
            "toxic": np.full(len(group_starts), is_toxic),
            "uses": np.diff(group_starts, append=len(words)),
            "texts": build_sketch(
                mix64(segment_sums(words.hashes, words.first))[text_indices[order]]
            ),
            **{
                name: build_sketch(contexts, interval)
                for name, interval in _SKETCH_SAMPLE_INTERVALS.items()
            },
        }
    )


def _merge_counts(counts_df: DataFrame) -> DataFrame:
    """Aggregate by key and add each class's distinct context count in a column named after it."""
    aggregates = {
        f"{c}_{x}": agg_fn(f"{c}_{x}")
        for c in _CLASSES
        for x, agg_fn in _MERGE_AGGREGATES.items()
    }
    distinct_counts = {label: _distinct_contexts_sql(label) for label in _CLASSES}
    return (
        counts_df.groupBy("key", "head")
        .agg(*alias_columns(**aggregates))
        .select("*", *alias_columns(**distinct_counts))
    )


def _distinct_contexts_sql(label: str) -> str:
    """Build SQL to estimate distinct contexts by linear counting on the first unsaturated sketch."""
    estimates = [
        f"if(bit_count({label}_{name}) < {_SKETCH_SATURATION_BITS},"
        f" {-64 * interval} * ln(1 - bit_count({label}_{name}) / 64), NULL)"
        for name, interval in _SKETCH_SAMPLE_INTERVALS.items()
    ]
    return f"least({label}_uses, coalesce({', '.join(estimates)}))"


def _g_statistic(
    toxic_count: Column, clean_count: Column, toxic_fraction: float
) -> Column:
    """Compute the G-test statistic for the null hypothesis of equal frequency in both classes."""
    terms = [
        F.when(
            observed > 0,
            observed * F.log(observed / (fraction * (toxic_count + clean_count))),
        ).otherwise(0.0)
        for observed, fraction in (
            (toxic_count, toxic_fraction),
            (clean_count, 1 - toxic_fraction),
        )
    ]
    return 2 * (terms[0] + terms[1])


def _mask(stem_bytes: int) -> int:
    return (1 << 8 * stem_bytes) - 1


def _prefilter_hash(keys: np.ndarray) -> np.ndarray:
    """Hash keys to 16 bits so that a lookup table can reject most words before the binary search."""
    return (keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(48)).view(np.int64)
