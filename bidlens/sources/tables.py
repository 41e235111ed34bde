"""Batch and streaming readers for the Parquet tables written by the crawler."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.schemas import BID_FIELDS, EVALUATION_FIELDS, RESULT_FIELDS, to_ddl
from bidlens.sources.files import Location

_FETCH_METADATA_DDL = "fetched_at timestamp, landed_at timestamp, run_id bigint"
_SCRAPE_METADATA_DDL = "scraped_at timestamp, landed_at timestamp"

SCHEMAS = {
    "crawl_runs": "run_id bigint, started_at timestamp, target_count int",
    "listing_pages": f"page_id bigint, {_FETCH_METADATA_DDL}, page_no int, url string, html string",
    "result_pages": (
        f"capture_id bigint, {_FETCH_METADATA_DDL}, bid_id string, visit string, request_url string, "
        "final_url string, html string"
    ),
    "raw_files": "file_id bigint, written_at timestamp, landed_at timestamp, content string",
    "bid_listings": f"listing_id bigint, {_SCRAPE_METADATA_DDL}, {to_ddl(BID_FIELDS)}",
    "bid_results": f"result_id bigint, {_SCRAPE_METADATA_DDL}, {to_ddl(RESULT_FIELDS)}",
    "vendor_evaluations": f"eval_id bigint, {_SCRAPE_METADATA_DDL}, {to_ddl(EVALUATION_FIELDS)}",
}
# Crawl tables hold raw captures; scrape tables hold the rows extracted from pages.
CRAWL_TABLES = ("crawl_runs", "listing_pages", "result_pages")
SCRAPE_TABLES = ("bid_listings", "bid_results", "vendor_evaluations")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, a file or a folder of files, with its declared schema."""
    path = Location(spark, f"{folder}/{name}.parquet").require(f"table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream; `files_per_batch` limits the files in each micro-batch."""
    location = Location(spark, f"{folder}/{name}.parquet")
    path = location.require(f"table {name}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a folder or a glob, so match a single file with a glob.
    return reader.parquet(
        f"{folder}/{{{name}.parquet}}" if location.is_file() else path
    )
