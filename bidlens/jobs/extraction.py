"""Extract raw records from crawled pages and build the crawler's refetch queue."""

from pyspark.sql import DataFrame, Observation, SparkSession

from bidlens.console import Echo, format_metrics
from bidlens.functions.columns import alias_columns
from bidlens.operators import crawl
from bidlens.portal import DEFAULT_PORTAL, Portal
from bidlens.scale.staging import ensure_parallelism
from bidlens.sources.raw_json import write_record_lines
from bidlens.sources.tables import read_table
from bidlens.sources.versions import VersionedOutput, replace_table


def get_collected_listings(
    spark: SparkSession, tables_dir: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Return the listings collected by each crawl run."""
    pages = ensure_parallelism(read_table(spark, tables_dir, "listing_pages"))
    return crawl.collect_listings(
        read_table(spark, tables_dir, "crawl_runs"), pages, portal
    )


def extract_records(
    spark: SparkSession, tables_dir: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Build a nested record for each collected listing."""
    outcomes = crawl.extract_visit_outcomes(
        ensure_parallelism(read_table(spark, tables_dir, "result_pages")), portal
    )
    return crawl.assemble_records(
        get_collected_listings(spark, tables_dir, portal), outcomes
    )


def run_extraction(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    portal: Portal = DEFAULT_PORTAL,
    note: str = "",
    echo: Echo = print,
) -> None:
    """Write the extracted records as JSON Lines, replacing the previous version."""
    observation = Observation()
    records = extract_records(spark, tables_dir, portal).observe(
        observation,
        *alias_columns(
            records="count(*)",
            with_result="count(result)",
            with_evaluations="count_if(size(evaluations) > 0)",
        ),
    )
    with VersionedOutput(spark, output_dir).publishing(note) as path:
        write_record_lines(records, path)
    echo(format_metrics(f"Raw records saved to {path}", observation.get))


def run_refetch_queue(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """Write the crawler's pending fetches, replacing the previous queue."""
    result_pages = read_table(spark, tables_dir, "result_pages")
    queue = crawl.build_refetch_queue(
        get_collected_listings(spark, tables_dir, portal), result_pages, portal
    )
    return replace_table(queue, output_dir)
