"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.scale.staging import new_scratch_path
from bidlens.streaming.base import StreamJob
from bidlens.streaming.bids import BidFlagsJob, ListingResultsJob, RepeatWinnersJob
from bidlens.streaming.crawl import CrawlHealthJob, CrawlSessionsJob, PageResultsJob
from bidlens.streaming.landing import EvaluationIngestionJob, RawFileProcessingJob


def stream_process_raw_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean and flag the rows of each raw file independently as the file lands."""
    return _run_catch_up(RawFileProcessingJob, spark, tables, output)


def stream_land_evaluations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest each evaluation row exactly once, flagging late arrivals."""
    return _run_catch_up(EvaluationIngestionJob, spark, tables, output)


def stream_page_results(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Extract each bid's result from its latest usable capture."""
    return _run_catch_up(PageResultsJob, spark, tables, output)


def stream_crawl_health(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count failed captures per sliding window, with an alert when failures are high."""
    return _run_catch_up(CrawlHealthJob, spark, tables, output)


def stream_crawl_sessions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Split each crawl run into sessions separated by inactivity gaps."""
    return _run_catch_up(CrawlSessionsJob, spark, tables, output)


def stream_bid_flags(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute each bid's three anomaly flags from results and evaluations arriving in any order."""
    return _run_catch_up(BidFlagsJob, spark, tables, output)


def stream_listing_result_join(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Join each scraped listing to the results scraped within the following hour."""
    return _run_catch_up(ListingResultsJob, spark, tables, output)


def stream_repeat_winners(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Find repeat winners based on each bid's latest result."""
    return _run_catch_up(RepeatWinnersJob, spark, tables, output)


def _run_catch_up(
    job_class: type[StreamJob], spark: SparkSession, tables: str, output: str | None
) -> DataFrame:
    return job_class(
        spark, tables, output or new_scratch_path(spark, "stream")
    ).catch_up()
