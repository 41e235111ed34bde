"""Incrementally maintained tables that merge new rows without reprocessing earlier ones.

A checkpoint table (the ledger) tracks the IDs of merged input rows. Each run processes every row
missing from it, regardless of timestamp. The ledger is written last and merges are idempotent, so
an interrupted batch is simply replayed.
"""

from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.competition import LARGE_GAP_THRESHOLD
from bidlens.operators.anomalies import flag_duplicates_and_anomalies
from bidlens.operators.changes import result_versions
from bidlens.operators.cleaning import clean_records
from bidlens.operators.current import clean_results
from bidlens.operators.records import ACCEPTED_FILTER, validate_records
from bidlens.scale.joins import get_latest_per_key, skew_join
from bidlens.scale.staging import (
    release_staged,
    ensure_parallelism,
    stage_table,
    stage_with_metrics,
)
from bidlens.schemas import PROCESSED_COLUMNS, REJECTED_COLUMNS, to_ddl
from bidlens.sources.batch_tables import (
    AppendTable,
    BatchWriter,
    KeyedTable,
    refresh_affected_keys,
)
from bidlens.sources.raw_json import split_records

# Ordering columns: the record with the greatest values is a bid's latest.
_RECENCY_COLUMNS = ["written_at", "file_id", "record_no"]


class IncrementalMerge(ABC):
    """Base class for incrementally merging input rows, identified by `id_column`, into `table`.

    Each batch writes `log`, then `table`, then the ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        id_column: str,
        log: AppendTable,
        table: KeyedTable,
    ):
        self.log = log
        self.table = table
        self._id = id_column
        self._ledger = AppendTable(
            spark, f"{base_path}/merged", [id_column], f"{id_column} bigint"
        )

    @abstractmethod
    def merge(self, batch_no: int, batch_df: DataFrame) -> None:
        """Merge one batch. Implementations must be idempotent."""

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        return self.table.read()

    def catch_up(self, source_df: DataFrame, batches: int = 1) -> None:
        """Merge rows not yet in the ledger, batched into equal `landed_at` intervals."""
        writer = BatchWriter()
        arrivals_df = source_df.select(
            self._id, F.expr("coalesce(unix_micros(landed_at), 0) AS micros")
        )
        pending_df, bounds = stage_with_metrics(
            skew_join(arrivals_df, self._ledger.read(), [self._id], "left_anti"),
            first="min(micros)",
            last="max(micros)",
        )
        next_batch = (
            max(table.last_batch() or 0 for table in (self.log, self._ledger)) + 1
        )
        for batch_no, (start, end) in enumerate(
            _split_range(*bounds.values(), batches), next_batch
        ):
            ids_df = (
                pending_df.filter(F.col("micros").between(start, end))
                .select(self._id)
                .distinct()
            )
            time_filter = f"landed_at BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            candidates_df = source_df.filter(f"{time_filter} OR landed_at IS NULL")
            with writer.batch(batch_no):
                self.merge(
                    batch_no,
                    stage_table(
                        skew_join(candidates_df, ids_df, [self._id], "left_semi")
                    ),
                )
                self._ledger.append(batch_no, ids_df)
        release_staged(pending_df)


def _split_range(
    first: int | None, last: int | None, num_splits: int
) -> list[tuple[int, int]]:
    """Split the range [first, last] into at most `num_splits` inclusive subranges."""
    if first is None:
        return []
    starts = sorted(
        {first + (last + 1 - first) * i // num_splits for i in range(num_splits + 1)}
    )
    return [(start, next_start - 1) for start, next_start in pairwise(starts)]


class ProcessedBids(IncrementalMerge):
    """Processed rows for the latest record of each bid. `log` is the quarantine table."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        gap_threshold: float = LARGE_GAP_THRESHOLD,
    ):
        schema = to_ddl(PROCESSED_COLUMNS | {"written_at": "timestamp"})
        super().__init__(
            spark,
            base_path,
            "file_id",
            AppendTable(
                spark, f"{base_path}/quarantine", ["file_id"], to_ddl(REJECTED_COLUMNS)
            ),
            KeyedTable(spark, f"{base_path}/rows", ["bid_id"], schema),
        )
        self._gap_threshold = gap_threshold

    def merge(self, batch_no: int, batch_df: DataFrame) -> None:
        """Upsert records from the raw files by bid ID, unless the stored rows are newer."""
        validated_df = validate_records(split_records(ensure_parallelism(batch_df)))
        cleaned_df, rejected_df = clean_records(
            validated_df.filter(f"NOT {ACCEPTED_FILTER} OR bid['bid_id'] <> ''")
        )
        quarantined_files_df = (
            self.log.rows_for(rejected_df).select("file_id").distinct()
        )
        new_rejected_df = skew_join(
            rejected_df, quarantined_files_df, ["file_id"], "left_anti"
        )
        self.log.append(batch_no, new_rejected_df.hint("rebalance"))

        existing_df = self.table.rows_for(cleaned_df, before=batch_no)
        candidates_df = cleaned_df.select("bid_id", *_RECENCY_COLUMNS).union(
            existing_df.select("bid_id", *_RECENCY_COLUMNS)
        )
        latest_df = get_latest_per_key(candidates_df, ["bid_id"], _RECENCY_COLUMNS)
        updates_df = stage_table(skew_join(cleaned_df, latest_df, latest_df.columns))
        self.table.replace(
            batch_no, flag_duplicates_and_anomalies(updates_df, self._gap_threshold)
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*PROCESSED_COLUMNS)


class ResultHistory(IncrementalMerge):
    """Version history (SCD Type 2) of each bid's result.

    `log` retains the scrapes because a late-arriving one may split an already closed version.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        tracked_fields = "winner string, winner_price double, num_bidders int"
        scrape_schema = (
            f"bid_id string, scraped_at timestamp, result_id bigint, {tracked_fields}"
        )
        version_schema = (
            f"bid_id string, version_no int, {tracked_fields}, "
            "valid_from timestamp, valid_to timestamp, scrapes bigint"
        )
        super().__init__(
            spark,
            base_path,
            "result_id",
            AppendTable(spark, f"{base_path}/scrapes", ["bid_id"], scrape_schema),
            KeyedTable(spark, f"{base_path}/versions", ["bid_id"], version_schema),
        )

    def merge(self, batch_no: int, batch_df: DataFrame) -> None:
        """Recompute the version history of the bids affected by this batch."""
        refresh_affected_keys(
            self.log, self.table, batch_no, clean_results(batch_df), result_versions
        )
