"""Job that builds and saves the report from the processed CSV."""

from pyspark.sql import SparkSession

from bidlens.console import Echo, format_metrics, format_table
from bidlens.functions.competition import MIN_REPEAT_WINS
from bidlens.operators import insights
from bidlens.operators.partial import describe_skipped_checks
from bidlens.sources.processed_csv import read_processed
from bidlens.sources.report_json import SavedReport
from bidlens.sources.versions import VersionedOutput


def run_insights(
    spark: SparkSession,
    processed_path: str,
    output: str,
    note: str = "",
    echo: Echo = print,
    at_least: int = MIN_REPEAT_WINS,
) -> SavedReport:
    """Build a report from a processed CSV, replace the previous report, and print a digest.

    `at_least` is the minimum number of bids won to qualify as a repeat winner.
    """
    processed_df = read_processed(spark, processed_path)
    for message in describe_skipped_checks(processed_df.columns):
        echo(message)
    report = insights.Report(processed_df, at_least=at_least)
    metrics = report.figures()
    with VersionedOutput(spark, output).publishing(note) as path:
        saved_report = SavedReport(spark, path)
        saved_report.write_lists(report.entries(metrics), report.repeat_wins())
        saved_report.write_summary(metrics, processed_df.columns)

    gap_metrics = {f"{name}_gap_pct": gap for name, gap in metrics["pricing"].items()}
    echo(format_metrics(f"Report saved to {path}", metrics["overview"] | gap_metrics))
    digest_df = insights.digest(saved_report.entries(), list(metrics["anomalies"]))
    echo(format_table("Digest", digest_df.orderBy("section", "line_no")))
    return saved_report
