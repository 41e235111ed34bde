"""Streaming ingestion jobs that process raw JSON files and append evaluations exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.functions.dates import MICROS_PER_SECOND
from bidlens.functions.names import normalize_name
from bidlens.functions.prices import parse_price
from bidlens.operators.anomalies import flag_duplicates_and_anomalies
from bidlens.operators.cleaning import clean_records
from bidlens.operators.records import validate_records
from bidlens.scale.staging import ensure_parallelism
from bidlens.schemas import PROCESSED_COLUMNS, REJECTED_COLUMNS, to_ddl
from bidlens.sources.batch_tables import AppendTable
from bidlens.sources.raw_json import split_records
from bidlens.streaming.base import StreamJob

LATE_AFTER_SECONDS = 24 * 3600


class RawFileProcessingJob(StreamJob):
    """Cleans and flags each raw file independently as it arrives, and appends its rows."""

    @property
    def table(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/rows", ["file_id"], to_ddl(PROCESSED_COLUMNS)
        )

    @property
    def quarantine(self) -> AppendTable:
        """The table of rejected files and records, with their raw text and rejection reason."""
        folder = f"{self.folder}/quarantine"
        return AppendTable(self.spark, folder, ["file_id"], to_ddl(REJECTED_COLUMNS))

    def updates(self) -> DataFrame:
        return self.follow("raw_files").select("file_id", "content")

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        cleaned_df, rejected_df = clean_records(
            validate_records(split_records(ensure_parallelism(batch_df)))
        )
        self.quarantine.append(batch_id, rejected_df.hint("rebalance"))
        self.table.append(
            batch_id,
            flag_duplicates_and_anomalies(
                cleaned_df, self.gap_threshold, scope=["file_id"]
            ),
        )


class EvaluationIngestionJob(StreamJob):
    """Deduplicates evaluations by `eval_id`, flags late arrivals and appends the rows."""

    @property
    def table(self) -> AppendTable:
        schema = (
            "eval_id bigint, bid_id string, scraped_at timestamp, vendor_name string, "
            "vendor_price double, is_late boolean"
        )
        return AppendTable(
            self.spark, f"{self.folder}/evaluations", ["eval_id"], schema
        )

    def updates(self) -> DataFrame:
        delay_micros = "unix_micros(landed_at) - unix_micros(scraped_at)"
        cleaned_cols = alias_columns(
            vendor_name=normalize_name("vendor_name"),
            vendor_price=F.nanvl(parse_price("vendor_price"), F.lit(0.0)),
            is_late=f"{delay_micros} > {LATE_AFTER_SECONDS * MICROS_PER_SECOND}",
        )
        return (
            self.follow("vendor_evaluations")
            .select(
                "eval_id",
                "bid_id",
                "scraped_at",
                "landed_at",
                "vendor_name",
                "vendor_price",
            )
            .dropDuplicates(["eval_id"])
            .select("eval_id", "bid_id", "scraped_at", *cleaned_cols)
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        self.table.append(batch_id, batch_df)
