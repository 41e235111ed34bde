"""Read a corpus's Parquet tables and define its holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.sources.files import Location


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<corpus_dir>/<name>.parquet`, which may be a single file or a directory.

    - documents: doc_id, text, lang, source, n_chars
    - labels: doc_id, toxic
    - benchmark: item_id, text
    - pages: page_id, url, html
    - embeddings: vec_id, embedding
    - conversations: conv_id, turn, role, text
    """
    return spark.read.parquet(
        Location(spark, f"{corpus_dir}/{name}.parquet").require(f"table {name}")
    )


def held_out() -> Column:
    """Return whether a row's `doc_id` is in the 25% holdout split excluded from all training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
