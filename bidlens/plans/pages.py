"""Queries over the captured listing and detail pages."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.console import to_stderr
from bidlens.jobs.extraction import (
    get_collected_listings,
    extract_records,
    run_refetch_queue,
)
from bidlens.jobs.full_run import FullPipeline
from bidlens.operators import (
    captures,
    crawl,
    crawl_monitoring,
    detail_pages,
    listing_pages,
)
from bidlens.scale.staging import new_scratch_path, ensure_parallelism
from bidlens.sources.tables import read_table


def html_table_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Extract all HTML table cells from the detail pages."""
    return detail_pages.table_cells(_read_detail_pages(spark, tables))


def choose_result_table(spark: SparkSession, tables: str) -> DataFrame:
    """Identify each detail page's evaluation table and its name, price, rank and status columns."""
    return detail_pages.extract_result_tables(_read_detail_pages(spark, tables))


def extract_vendor_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the vendor rows from each detail page."""
    return detail_pages.vendor_rows(_read_detail_pages(spark, tables))


def extract_bid_results(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the winner, winning price, participant count and result date from each detail page."""
    return detail_pages.page_results(_read_detail_pages(spark, tables))


def classify_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each detail page capture as usable, login, redirect, captcha or empty."""
    classified = captures.classify_captures(_read_detail_pages(spark, tables))
    return classified.select("capture_id", *captures.CLASSIFICATION_COLUMNS)


def extract_bid_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the bid cards from each listing page."""
    return listing_pages.bid_cards(_read_listing_pages(spark, tables))


def resolve_bid_links(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each card's absolute URL, numeric ID, result URL and fallback result URL."""
    return listing_pages.with_links(extract_bid_cards(spark, tables)).select(
        "page_id",
        "card_no",
        "bid_id",
        "bid_url",
        "numeric_id",
        "result_url",
        "alternate_url",
    )


def listing_page_state(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each listing page's pagination state and whether the awarded-bids filter was active."""
    return listing_pages.extract_page_states(_read_listing_pages(spark, tables))


def collect_run_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the bids that each crawl run collects, page by page, up to its target count."""
    collected = get_collected_listings(spark, tables)
    return collected.select("run_id", "record_no", "page_id", "card_no", "bid_id")


def extract_bid_records(spark: SparkSession, tables: str) -> DataFrame:
    """Build a nested record of listing, result and evaluations for each bid that a run collected."""
    return extract_records(spark, tables)


def crawl_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the bids with a result and evaluations, and the bids that failed, per crawl run."""
    outcomes = crawl.extract_visit_outcomes(_read_detail_pages(spark, tables))
    runs = read_table(spark, tables, "crawl_runs")
    return crawl.compute_crawl_coverage(
        runs, get_collected_listings(spark, tables), outcomes
    )


def visit_disagreements(spark: SparkSession, tables: str) -> DataFrame:
    """Find bids whose bidders, winner or prices differ between a run's two visits."""
    return crawl.find_visit_mismatches(
        crawl.extract_visit_outcomes(_read_detail_pages(spark, tables))
    )


def refetch_queue(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return the queue of pending detail page visits, each with the next URL to try."""
    output = output or new_scratch_path(spark, "refetch-queue")
    return run_refetch_queue(spark, tables, output)


def layout_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the portal's table layouts by month to detect redesigns that break extraction."""
    return crawl_monitoring.compute_layout_drift(_read_detail_pages(spark, tables))


def blocked_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods when a crawl run was blocked by logins, redirects or captchas."""
    return crawl_monitoring.find_blocked_episodes(
        captures.classify_captures(_read_detail_pages(spark, tables))
    )


def pages_to_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline (extraction, processing and insights) and return the saved report."""
    output = output or new_scratch_path(spark, "full-run")
    pipeline = FullPipeline(spark, tables, output, echo=to_stderr)
    pipeline.run()
    return pipeline.report().entries_with_bid_ids()


def _read_detail_pages(spark: SparkSession, tables: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables, "result_pages"))


def _read_listing_pages(spark: SparkSession, tables: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables, "listing_pages"))
