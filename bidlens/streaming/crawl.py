"""Streaming jobs that track latest results, health and stalls from a running crawl's captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.operators.captures import classify_captures, parse_usable_pages
from bidlens.operators.crawl_monitoring import (
    aggregate_activity_buckets,
    crawl_sessions,
    compute_health_windows,
)
from bidlens.operators.detail_pages import with_result
from bidlens.sources.batch_tables import AppendTable, KeyedTable, refresh_affected_keys
from bidlens.streaming.base import StreamJob


class PageResultsJob(StreamJob):
    """Maintains each bid's result from its latest usable capture, with one state row per bid."""

    @property
    def table(self) -> KeyedTable:
        schema = (
            "bid_id string, capture_id bigint, fetched_at timestamp, winner_name string, "
            "winner_price string, num_bidders int, result_date string"
        )
        return KeyedTable(self.spark, f"{self.folder}/results", ["bid_id"], schema)

    def updates(self) -> DataFrame:
        # Repartition first: a batch often has few files, and parsing costs far more than a shuffle.
        captures = self.follow("result_pages").repartition("capture_id")
        result_fields = ("winner_name", "winner_price", "num_bidders", "result_date")
        latest_result = F.max(
            F.struct(
                "fetched_at",
                "capture_id",
                *(f"result.{name}" for name in result_fields),
            )
        )
        return (
            with_result(parse_usable_pages(captures, self.portal))
            .groupBy("bid_id")
            .agg(latest_result.alias("latest"))
            .select("bid_id", "latest.*")
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        self.table.replace(batch_id, batch_df)


class CrawlHealthJob(StreamJob):
    """Maintains failure counts and alerts per sliding window, with one state row per window."""

    @property
    def table(self) -> KeyedTable:
        schema = (
            "window_start timestamp, captures bigint, failed bigint, captchas bigint, "
            "logins bigint, alert boolean"
        )
        return KeyedTable(
            self.spark, f"{self.folder}/windows", ["window_start"], schema
        )

    def updates(self) -> DataFrame:
        return compute_health_windows(
            classify_captures(self.follow("result_pages"), self.portal)
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        self.table.replace(batch_id, batch_df)


class CrawlSessionsJob(StreamJob):
    """Sessionizes each crawl run's activity; a late capture may merge two sessions.

    Spark's session windows emit a session only after the watermark closes it. To include open
    sessions and accept arbitrarily late data, the runs in each batch are recomputed from a
    log of five-minute aggregates.
    """

    _SPAN = "started_at timestamp, ended_at timestamp, captures bigint, retries bigint"

    @property
    def table(self) -> KeyedTable:
        schema = f"run_id bigint, {self._SPAN}"
        return KeyedTable(self.spark, f"{self.folder}/sessions", ["run_id"], schema)

    def updates(self) -> DataFrame:
        return self.follow("result_pages").select("run_id", "fetched_at", "request_url")

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        schema = f"run_id bigint, cell bigint, {self._SPAN}"
        bucket_log = AppendTable(self.spark, f"{self.folder}/cells", ["run_id"], schema)
        refresh_affected_keys(
            bucket_log,
            self.table,
            batch_id,
            aggregate_activity_buckets(batch_df),
            crawl_sessions,
        )
