"""Queries over the raw JSON files: validation, cleaning, red flags and the report."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.console import to_stderr
from bidlens.functions.competition import MIN_REPEAT_WINS
from bidlens.functions.prices import parse_amount
from bidlens.jobs.merging import ProcessedBids
from bidlens.jobs.processing import run_cleaning, run_processing, run_validation
from bidlens.jobs.reporting import run_insights
from bidlens.operators import audit, insights
from bidlens.operators.anomalies import flag_anomalies, flag_duplicates_and_anomalies
from bidlens.operators.cleaning import clean_records, clean_values, mark_duplicates
from bidlens.operators.partial import describe_skipped_checks
from bidlens.operators.records import ACCEPTED_FILTER, flatten_records, validate_records
from bidlens.scale.staging import new_scratch_path, ensure_parallelism, stage_table
from bidlens.schemas import FLAT_FIELDS, NAME_COLUMNS, POSITION_COLUMNS, PRICE_COLUMNS
from bidlens.sources.processed_csv import (
    replace_na_with_null,
    read_processed,
    write_csv,
)
from bidlens.sources.raw_json import split_records
from bidlens.sources.tables import SCRAPE_TABLES, read_table
from bidlens.sources.versions import VersionedOutput

_ANOMALY_INPUT_COLUMNS = ("bid_id", *NAME_COLUMNS, *PRICE_COLUMNS)


def validate_raw_records(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the validation result for every raw file and record, and quarantine the rejected ones."""
    output = output or new_scratch_path(spark, "quarantine")
    validated = run_validation(_read_raw_records(spark, tables), output)
    return validated.drop("rejected_text")


def flatten_raw_records(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten accepted records to one row per bid and vendor, leaving text values unchanged."""
    accepted = validate_records(_read_raw_records(spark, tables)).filter(
        ACCEPTED_FILTER
    )
    return flatten_records(accepted).select(*POSITION_COLUMNS, *FLAT_FIELDS)


def clean_bid_records(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the cleaning job (prices, names, missing values, duplicate flags) and return the saved rows."""
    output = output or new_scratch_path(spark, "cleaning")
    records = _read_raw_records(spark, tables)
    return run_cleaning(
        records, f"{output}/cleaned", f"{output}/quarantine", echo=to_stderr
    )


def process_bid_records(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the processing job and return its saved output: the cleaned rows with their three red flags."""
    output = output or new_scratch_path(spark, "processing")
    records = _read_raw_records(spark, tables)
    return run_processing(
        records, f"{output}/processed", f"{output}/quarantine", echo=to_stderr
    )


def read_processed_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip the processed rows through CSV, reading NA markers as null."""
    return read_processed(spark, _save_processed_csv(spark, tables))


def insights_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the insights job on the processed CSV and return the saved report, one row per entry."""
    output = output or new_scratch_path(spark, "report")
    processed_path = _save_processed_csv(spark, tables)
    report = run_insights(spark, processed_path, output, echo=to_stderr)
    return report.entries_with_bid_ids()


def report_rankings(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    at_least: int = MIN_REPEAT_WINS,
) -> DataFrame:
    """Return the saved report's repeat winners (one row per win) and categories, ranked by count."""
    output = output or new_scratch_path(spark, "report")
    processed_path = _save_processed_csv(spark, tables)
    report = run_insights(
        spark, processed_path, output, echo=to_stderr, at_least=at_least
    )
    return insights.build_rankings(report.entries(), report.wins())


def custom_flag_report(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    added: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the saved report's counts for every anomaly column in the processed CSV, including `added` ones.

    By default, `added` holds two flags (awards with no winner and awards above the buyer's estimate)
    with a non-flag column between them.
    """
    output = output or new_scratch_path(spark, "custom-flags")
    if added is None:
        added = {
            "anomaly_no_winner": F.col("winner_name").isin("", "none"),
            "reviewed": F.lit(True),
            "anomaly_above_estimate": F.col("winner_price") > parse_amount("bid_value"),
        }
    processed_path = f"{output}/processed"
    quarantine_path = f"{output}/quarantine"
    run_processing(
        _read_raw_records(spark, tables),
        processed_path,
        quarantine_path,
        echo=to_stderr,
        added=added,
    )
    report = run_insights(spark, processed_path, f"{output}/report", echo=to_stderr)
    return insights.get_flag_counts(
        report.entries(), insights.get_flag_columns(report.columns())
    )


def merge_processed_bids(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert each bid's latest processed rows in two batches and return the stored table."""
    output = output or new_scratch_path(spark, "processed-bids")
    target_table = ProcessedBids(spark, output)
    target_table.catch_up(read_table(spark, tables, "raw_files"), batches=2)
    return target_table.read()


def cleaning_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cleaning metrics for each raw file."""
    cleaned, rejected = clean_records(
        validate_records(_read_raw_records(spark, tables))
    )
    files = read_table(spark, tables, "raw_files")
    return audit.compute_cleaning_metrics(files, mark_duplicates(cleaned), rejected)


def processing_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the processed rows: counts, completeness, duplicates, anomalies and price statistics."""
    return audit.processing_summary(
        stage_table(_get_processed_subset(spark, tables, "is_complete"))
    )


def anomaly_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows and bids with each red flag."""
    return audit.anomaly_totals(flag_anomalies(_stage_cleaned_columns(spark, tables)))


def report_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Return a condensed version of the report."""
    report = insights.Report(
        replace_na_with_null(_get_processed_subset(spark, tables, "category"))
    )
    return insights.digest(
        stage_table(report.entries(report.figures(insights.DIGEST_METRIC_SECTIONS)))
    )


def report_partial_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute headline metrics for each scraped table, treating it as an export with missing columns."""

    def compute_headline_metrics(table_name: str) -> DataFrame:
        export = read_table(spark, tables, table_name)
        for message in describe_skipped_checks(export.columns):
            to_stderr(f"{table_name}: {message}")
        input_columns = [
            column
            for column in export.columns
            if column in (*_ANOMALY_INPUT_COLUMNS, "category")
        ]
        cleaned = stage_table(clean_values(export.select(*input_columns)))
        processed = replace_na_with_null(flag_anomalies(mark_duplicates(cleaned)))
        return (
            insights.Report(processed)
            .headline()
            .selectExpr(f"'{table_name}' AS source", "*")
        )

    return reduce(DataFrame.union, map(compute_headline_metrics, SCRAPE_TABLES))


def _read_raw_records(spark: SparkSession, tables: str) -> DataFrame:
    files = read_table(spark, tables, "raw_files").select("file_id", "content")
    return split_records(ensure_parallelism(files))


def _stage_cleaned_columns(
    spark: SparkSession, tables: str, *extra_columns: str
) -> DataFrame:
    return stage_table(
        clean_values(flatten_raw_records(spark, tables)).select(
            *_ANOMALY_INPUT_COLUMNS, *extra_columns
        )
    )


def _get_processed_subset(
    spark: SparkSession, tables: str, *extra_columns: str
) -> DataFrame:
    return flag_duplicates_and_anomalies(
        _stage_cleaned_columns(spark, tables, *extra_columns)
    )


def _save_processed_csv(spark: SparkSession, tables: str) -> str:
    output = VersionedOutput(spark, new_scratch_path(spark, "processed"))
    with output.publishing() as path:
        write_csv(
            flag_duplicates_and_anomalies(
                stage_table(clean_values(flatten_raw_records(spark, tables)))
            ),
            path,
        )
    return output.folder
