"""Queries that run each operator on a full table in the corpus directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.console import format_table, to_stderr
from bidlens.functions.columns import alias_columns
from bidlens.llm import stages, warc
from bidlens.llm.decontamination import detect_contamination
from bidlens.llm.language import identify_languages
from bidlens.llm.near_duplicates import cluster_near_duplicates
from bidlens.llm.packing import pack_chunks
from bidlens.llm.sharding import hilbert_shards
from bidlens.llm.similar_vectors import LINK_COLUMNS, link_similar_vectors
from bidlens.llm.tables import held_out, read_corpus_table
from bidlens.llm.token_counts import count_tokens
from bidlens.llm.token_ids import tokenizer_path
from bidlens.llm.toxicity import score_toxicity
from bidlens.scale.staging import (
    new_scratch_path,
    ensure_parallelism,
    stage_with_metrics,
)

NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's predicted language, its probability and a rejection flag."""
    model = stages.build_language_model(read_corpus_table(spark, tables, "documents"))
    predictions = identify_languages(_read_document_texts(spark, tables), model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word spans that match benchmark items, and a digest of those items."""
    contamination = detect_contamination(
        _read_document_texts(spark, tables),
        read_corpus_table(spark, tables, "benchmark"),
    )
    item_ids_csv = "array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ',')"
    summary_columns = alias_columns(
        n_items="bigint(size(item_ids))",
        items_sha256=f"sha2({item_ids_csv}, 256)",
        contaminated="n_hit > 0",
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *summary_columns, "hit_spans"
    )


def archived_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in `output` and read them back.

    The reader is sized for the largest record written. Corrupt byte ranges are logged to stderr,
    and `OSError` is raised if fewer records are read than were written.
    """
    pages = ensure_parallelism(read_corpus_table(spark, tables, "pages"))
    archives = warc.write_archives(pages, output or new_scratch_path(spark, "archives"))
    aggregations = alias_columns(
        records="coalesce(sum(records), 0)", largest="coalesce(max(largest_record), 0)"
    )
    write_metrics = archives.agg(*aggregations).first()
    payload_columns = {
        "payload_bytes": "bigint(length(payload))",
        "payload_digest": "sha1(payload)",
    }
    entries, read_metrics = stage_with_metrics(
        warc.read_archives(archives, largest_record=write_metrics.largest)
        .withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType))
        .select("*", *alias_columns(**payload_columns))
        .drop("payload", "url", "date", "stated_digest"),
        gaps="count(damage)",
        records="count_if(damage IS NULL)",
    )
    if read_metrics["gaps"]:
        to_stderr(format_table("Quarantined bytes", warc.get_corrupt_ranges(entries)))
    if read_metrics["records"] < write_metrics.records:
        raise OSError(
            f"only {read_metrics['records']} of {write_metrics.records} written records came back"
        )
    resolved = warc.resolve_revisits(
        warc.get_valid_records(entries), list(payload_columns)
    )
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic passages."""
    model = stages.build_toxicity_model(
        spark, read_corpus_table(spark, tables, "documents"), tables
    )
    predicted = (
        (F.col("score") >= stages.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = score_toxicity(_read_document_texts(spark, tables), model)
    return scored.select("doc_id", held_out(), "score", predicted, "passages")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether to keep it."""
    return cluster_near_duplicates(_read_document_texts(spark, tables))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document chunk with a checksum of its token ids and its sequence position."""
    chunks = stages.chunk_documents(read_corpus_table(spark, tables, "documents"))
    return pack_chunks(chunks.drop("ids"), stages.SEQUENCE_TOKENS)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by metadata.

    `size` is the text length in bytes plus eight for the id. `grown_shard` is null because adding a
    shard recomputes all range boundaries along the Hilbert curve.
    """
    docs = read_corpus_table(spark, tables, "documents")
    return hilbert_shards(docs, SHARD_DIMENSIONS, NUM_SHARDS, ["doc_id"]).selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 8 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's near-duplicate count, connected component, and whether to keep it."""
    vectors = read_corpus_table(spark, tables, "embeddings").select(
        "vec_id", "embedding"
    )
    return link_similar_vectors(vectors).select("vec_id", *LINK_COLUMNS)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    token_counts = count_tokens(
        _read_document_texts(spark, tables), tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def _read_document_texts(spark: SparkSession, tables: str) -> DataFrame:
    return ensure_parallelism(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    )
