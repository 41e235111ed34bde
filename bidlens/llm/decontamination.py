"""Detect benchmark contamination in a corpus using word n-gram matching."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.llm.frames import (
    column,
    columns_except,
    look_up,
    make_text_udf,
    with_struct_fields,
)
from bidlens.llm.wu_manber import NgramMatcher
from bidlens.scale.staging import stage_table, stage_with_metrics

CONTAMINATION_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids")

# Collapse consecutive indices in the sorted `hit_words` array into spans.
_HIT_SPANS_SQL = """zip_with(
    filter(hit_words, (word, i) -> NOT get(hit_words, i - 1) <=> word - 1),
    filter(hit_words, (word, i) -> NOT get(hit_words, i + 1) <=> word + 1),
    (first, last) -> named_struct('start', first, 'end', last + 1))"""


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_column: str = "text",
    ngram_size: int = 10,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag passages that match `ngram_size` consecutive words of a benchmark item (item_id, text).

    A shorter item counts as one n-gram. Tokenization follows `arrays.TokenizedTexts`. Added columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by any match;
    - `hit_spans`: runs of matched words as zero-based, end-exclusive (start, end) spans;
    - `item_ids`: the sorted IDs of the items with a matching n-gram.

    Matching runs in the task that scans the text, using broadcast lookup tables. A benchmark larger
    than `part_bytes` is hash-partitioned into shards of about that size, each with its own corpus
    scan, which bounds the table size without skipping any item.

    A null or empty text in either table has no words. An item with a null ID contributes matches
    but is not listed, and duplicate items are listed once. Texts are never truncated, duplicate
    rows are preserved, either table may be empty, and existing columns with any of the four output
    names are replaced.
    """
    items_df = benchmark_df.select(
        "item_id", F.make_valid_utf8("text").cast("binary").alias("text")
    )
    total_bytes = (
        items_df.selectExpr("sum(coalesce(length(text), 0) + 8)").first()[0] or 0
    )
    num_shards = total_bytes // part_bytes + 1
    passthrough = F.struct(*columns_except(docs_df, CONTAMINATION_COLUMNS))
    texts_df = docs_df.select(
        passthrough.alias("row"), column(text_column).alias("text")
    )

    def search_shard(shard: int) -> DataFrame:
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).distinct()
        return with_struct_fields(
            texts_df, _find_ngram_matches(shard_df, ngram_size, F.col("text"))
        )

    matches_df = search_shard(0)
    if num_shards > 1:
        matches_df = _merge_search_hits(
            [search_shard(shard) for shard in range(1, num_shards)], matches_df
        )
    return matches_df.select(
        "row.*",
        "n_words",
        *alias_columns(
            n_hit="bigint(size(hit_words))",
            hit_spans=_HIT_SPANS_SQL,
            item_ids="sort_array(array_distinct(array_compact(item_ids)))",
        ),
    )


def _find_ngram_matches(items_df: DataFrame, ngram_size: int, text: Column) -> Column:
    ids, texts = map(pa.ChunkedArray.combine_chunks, items_df.toArrow().columns)
    matcher = NgramMatcher(ids, texts.fill_null(b"").to_pylist(), ngram_size)
    return make_text_udf(items_df.sparkSession, matcher.search, matcher.result_type)(
        text
    )


def _merge_search_hits(
    shard_results: list[DataFrame], matches_df: DataFrame
) -> DataFrame:
    """Merge other shards' matches for the same texts into `matches_df`, joining on a text hash."""
    digest = F.sha2("text", 256).alias("digest")
    hit_dfs = [
        stage_table(
            df.filter("size(hit_words) > 0").select(digest, "hit_words", "item_ids")
        )
        for df in shard_results
    ]
    agg_exprs = alias_columns(
        words="flatten(collect_set(hit_words))", ids="flatten(collect_set(item_ids))"
    )
    other_hits_df, metrics = stage_with_metrics(
        reduce(DataFrame.union, hit_dfs).groupBy("digest").agg(*agg_exprs),
        values="coalesce(sum(size(words) + size(ids)), 0)",
    )
    return look_up(
        matches_df.select("*", digest), other_hits_df, metrics["values"], ["digest"]
    ).selectExpr(
        "row",
        "n_words",
        "sort_array(array_union(hit_words, coalesce(words, array()))) AS hit_words",
        "concat(item_ids, coalesce(ids, array())) AS item_ids",
    )
