"""Queries over the scraped tables: cleaning, current bid state, changes and data quality."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.functions.names import normalize_name
from bidlens.functions.prices import parse_price
from bidlens.jobs.exporting import BidTables
from bidlens.jobs.merging import ResultHistory
from bidlens.operators import changes, current, data_quality, sketches
from bidlens.scale.staging import new_scratch_path
from bidlens.sources.tables import SCRAPE_TABLES, read_table
from bidlens.sources.versions import replace_table

# The export query first loads the rows that landed before this timestamp, then loads all rows.
INITIAL_LOAD_CUTOFF = "2025-07-01 00:00:00Z"


def parse_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Return each evaluation's raw price string and its parsed numeric value."""
    raw_prices = (
        _read_evaluations(spark, tables).select("eval_id", "vendor_price").distinct()
    )
    return raw_prices.withColumn("price", parse_price("vendor_price"))


def normalize_vendor_names(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw and normalised name of each evaluation's vendor and each result's winner."""
    vendors = _read_evaluations(spark, tables).selectExpr(
        "'vendor'", "eval_id", "vendor_name"
    )
    winners = _read_results(spark, tables).selectExpr(
        "'winner'", "result_id", "winner_name"
    )
    names = vendors.union(winners).toDF("source", "row_id", "raw_name").distinct()
    return names.withColumn("normalized", normalize_name("raw_name"))


def current_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each bid's latest listing with cleaned text and typed quantity, value and dates."""
    return current.current_listings(read_table(spark, tables, "bid_listings"))


def current_results(spark: SparkSession, tables: str) -> DataFrame:
    """Return each bid's latest result with a cleaned winner name and winning price."""
    return current.current_results(_read_results(spark, tables))


def current_offers(spark: SparkSession, tables: str) -> DataFrame:
    """Return one cleaned offer per bid and vendor from each bid's latest evaluation scrape."""
    return current.current_offers(_read_evaluations(spark, tables))


def current_awards(spark: SparkSession, tables: str) -> DataFrame:
    """Return the current listings that have a result, with the winner and winning price."""
    return current.build_awards(
        current_listings(spark, tables), current_results(spark, tables)
    )


def current_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per bid with buyer, winner, competition, price gap and anomaly flags."""
    return current.build_bid_facts(*_load_current_tables(spark, tables))


def bid_facts(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Materialise `current_facts` as the table that dashboards read."""
    output = output or new_scratch_path(spark, "bid-facts")
    return replace_table(current_facts(spark, tables), output)


def bid_result_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the history table of each bid's winner, price and bidder count in two merge batches."""
    output = output or new_scratch_path(spark, "result-history")
    history = ResultHistory(spark, output)
    history.catch_up(_read_results(spark, tables), batches=2)
    return history.read()


def export_bid_tables(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the buyer, vendor, bid and offer tables in two steps and join them on their keys."""
    export = BidTables(spark, output or new_scratch_path(spark, "bid-tables"))
    scraped_dfs = [read_table(spark, tables, name) for name in SCRAPE_TABLES]
    export.load(
        *(
            df.filter(f"landed_at < TIMESTAMP '{INITIAL_LOAD_CUTOFF}'")
            for df in scraped_dfs
        )
    )
    export.load(*scraped_dfs)
    return export.joined()


def offer_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Detect offers that were added, removed or changed between two scrapes of a bid."""
    return changes.detect_offer_changes(_read_evaluations(spark, tables))


def column_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Profile nulls, blanks and placeholders in every text column by month."""
    scraped_dfs = {name: read_table(spark, tables, name) for name in SCRAPE_TABLES}
    return data_quality.profile_column_completeness(scraped_dfs)


def price_formats(spark: SparkSession, tables: str) -> DataFrame:
    """Profile price formats, showing which fail to parse or yield implausible values."""
    return data_quality.profile_price_formats(_read_evaluations(spark, tables))


def duplicate_offer_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Classify duplicates per bid and vendor by cause: listed twice, re-scraped or redelivered."""
    return data_quality.find_duplicate_offer_groups(_read_evaluations(spark, tables))


def reconcile_results(spark: SparkSession, tables: str) -> DataFrame:
    """Find bids whose listing, result and evaluations are missing or inconsistent."""
    return data_quality.reconcile(*_load_current_tables(spark, tables))


def approx_distinct_vendors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct vendors and bids per month, per year and overall from stored sketches."""
    output = output or new_scratch_path(spark, "monthly-summaries")
    monthly_sketches = sketches.build_monthly_sketches(_read_evaluations(spark, tables))
    stored_sketches = replace_table(monthly_sketches, output)
    return sketches.estimate_distinct_per_period(stored_sketches)


def frequent_bidders(spark: SparkSession, tables: str) -> DataFrame:
    """Find vendors that account for at least 0.5% of all evaluation rows."""
    return sketches.frequent_bidders(_read_evaluations(spark, tables))


def _read_evaluations(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "vendor_evaluations")


def _read_results(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "bid_results")


def _load_current_tables(spark: SparkSession, tables: str) -> list[DataFrame]:
    return [
        query(spark, tables)
        for query in (current_listings, current_results, current_offers)
    ]
