"""Pipeline stages that turn a corpus of raw documents into packed training sequences.

Each stage takes the Spark session, the remaining documents and the corpus table directory. Filter
stages preserve all input columns, regardless of their names. No stage truncates texts, and every
stage returns an empty result for empty input.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.decontamination import detect_contamination
from bidlens.llm.frames import deterministic_uniform, look_up
from bidlens.llm.language import LanguageModel, identify_languages, train_language_model
from bidlens.llm.near_duplicates import drop_near_duplicates
from bidlens.llm.packing import tokenize_and_chunk, pack_chunks
from bidlens.llm.tables import held_out, read_corpus_table
from bidlens.llm.token_ids import tokenizer_path
from bidlens.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from bidlens.scale.staging import (
    release_staged,
    ensure_parallelism,
    stage_and_release_intermediates,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TOXICITY_THRESHOLD = 0.3
TOXICITY_SAMPLE_ROWS = 200_000
SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"


def run_stages(
    spark: SparkSession, tables: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run named stages on `documents`, materializing each result as Parquet for the next stage."""
    docs_df = read_corpus_table(spark, tables, "documents")
    for _, stage in stages:
        result_df = stage_and_release_intermediates(
            partial(stage, spark, docs_df, tables)
        )
        release_staged(docs_df)
        docs_df = result_df
    return docs_df


def without_toxic(spark: SparkSession, docs_df: DataFrame, tables: str) -> DataFrame:
    """Keep documents that score below `TOXICITY_THRESHOLD`, or all if none is labelled toxic.

    Null and empty texts are treated as non-toxic. Rows without an id or label are scored but
    excluded from training, and duplicate rows get the same result.
    """
    scored_df = score_toxicity(
        _nest_source_row(docs_df), build_toxicity_model(spark, docs_df, tables)
    )
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def in_known_languages(
    spark: SparkSession, docs_df: DataFrame, tables: str
) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus languages.

    Texts that are null, contain no letters or are ambiguous are dropped, as are all texts if no row
    has a language label. Unlabelled rows are classified but excluded from training, and duplicate
    rows get the same result.
    """
    classified_df = identify_languages(
        _nest_source_row(docs_df), build_language_model(docs_df)
    )
    return classified_df.filter("NOT rejected").select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, tables: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Null and empty texts form one group. Duplicate rows are reduced to one, but rows without an id
    are all kept.
    """
    return drop_near_duplicates(ensure_parallelism(docs_df))


def without_leaks(spark: SparkSession, docs_df: DataFrame, tables: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are kept, ids are ignored, and duplicate rows get the same result.
    """
    contamination_df = detect_contamination(
        _nest_source_row(docs_df), read_corpus_table(spark, tables, "benchmark")
    )
    return contamination_df.filter("n_hit = 0").select("row.*")


def packed(spark: SparkSession, docs_df: DataFrame, tables: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a packed sequence.

    A null or empty text produces one single-token chunk. Duplicate rows and rows without an id are
    packed like any other, and chunks of equal length are assigned positions in id order.
    """
    return pack_chunks(chunk_documents(docs_df), SEQUENCE_TOKENS)


def chunk_documents(docs_df: DataFrame) -> DataFrame:
    """Split documents into chunks that fit in a sequence, each with a checksum of its token ids."""
    texts_df = ensure_parallelism(docs_df.select("doc_id", "text"))
    chunks_df = tokenize_and_chunk(
        texts_df, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def build_language_model(docs_df: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents that are not held out."""
    return train_language_model(docs_df.filter(~held_out()))


def build_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, tables: str
) -> ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out.

    Labels are downsampled to `TOXICITY_SAMPLE_ROWS` before the join to avoid shuffling the texts.
    """
    labels_df = read_corpus_table(spark, tables, "labels").select("doc_id", "toxic")
    labels_df = labels_df.dropna().filter(~held_out())
    sample_df = labels_df.filter(
        deterministic_uniform(F.col("doc_id")) * labels_df.count()
        < TOXICITY_SAMPLE_ROWS
    )
    texts_df = ensure_parallelism(docs_df.select("doc_id", "text"))
    labelled_df = look_up(texts_df, sample_df, sample_df.count(), ["doc_id"], "inner")
    return train_toxicity_model(labelled_df, sample_rows=TOXICITY_SAMPLE_ROWS)


def _nest_source_row(docs_df: DataFrame) -> DataFrame:
    """Select `text` and nest the source row in a struct so operators cannot overwrite its columns."""
    return ensure_parallelism(docs_df).select("text", F.struct("*").alias("row"))
