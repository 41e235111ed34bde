"""Tests that streaming jobs converge to the batch result despite out-of-order rows and restarts."""

import pytest

from bidlens.scale.staging import stage_table
from bidlens.streaming.bids import BidFlagsJob, ListingResultsJob, RepeatWinnersJob
from bidlens.streaming.crawl import CrawlHealthJob, CrawlSessionsJob, PageResultsJob
from bidlens.streaming.landing import EvaluationIngestionJob, RawFileProcessingJob
from tests.support.metering import measure_rows_read
from tests.support.rows import (
    at,
    append_rows,
    collect_rows,
    session_settings,
)

# Query name -> (job class, source tables, directory of the main output table).
STREAMS = {
    "stream_process_raw_files": (RawFileProcessingJob, ["raw_files"], "rows"),
    "stream_land_evaluations": (
        EvaluationIngestionJob,
        ["vendor_evaluations"],
        "evaluations",
    ),
    "stream_page_results": (PageResultsJob, ["result_pages"], "results"),
    "stream_crawl_health": (CrawlHealthJob, ["result_pages"], "windows"),
    "stream_crawl_sessions": (CrawlSessionsJob, ["result_pages"], "sessions"),
    "stream_bid_flags": (BidFlagsJob, ["bid_results", "vendor_evaluations"], "flags"),
    "stream_listing_result_join": (
        ListingResultsJob,
        ["bid_listings", "bid_results"],
        "matches",
    ),
    "stream_repeat_winners": (RepeatWinnersJob, ["bid_results"], "winners"),
}


def test_replayed_batch_does_not_write_duplicates(spark, tmp_path):
    def ingest(*eval_ids: int):
        common_fields = {"bid_id": "b", "scraped_at": at(0), "landed_at": at(1)}
        append_rows(
            tmp_path,
            "vendor_evaluations",
            [{"eval_id": n, **common_fields} for n in eval_ids],
        )
        return EvaluationIngestionJob(
            spark, str(tmp_path), str(tmp_path / "out")
        ).catch_up()

    ingest(1, 2)
    for commit_file in list((tmp_path / "out" / "checkpoint" / "commits").iterdir()):
        commit_file.unlink()
    assert sorted(row.eval_id for row in ingest(2, 3).collect()) == [1, 2, 3]


def test_repeat_winner_is_removed_when_newer_result_retracts_win(spark, tmp_path):
    def ingest(*results: tuple) -> dict:
        columns = ("result_id", "bid_id", "winner_name")
        rows = [
            dict(zip(columns, result), scraped_at=at(result[0])) for result in results
        ]
        job = RepeatWinnersJob(
            spark, append_rows(tmp_path, "bid_results", rows), str(tmp_path / "out")
        )
        return {row.winner: row.win_count for row in job.catch_up().collect()}

    assert ingest((5, "a", "Old"), (6, "b", "Old"), (7, "c", "New")) == {"old": 2}
    assert ingest((8, "b", "New"), (1, "c", "Old")) == {"new": 2}
    assert ingest((9, "c", None)) == {}


def test_retracted_win_is_excluded_from_total_value_and_last_win_time(spark, tmp_path):
    def ingest(*results: tuple) -> list:
        columns = ("result_id", "bid_id", "winner_name", "winner_price")
        rows = [
            dict(zip(columns, result), scraped_at=at(result[0])) for result in results
        ]
        job = RepeatWinnersJob(
            spark, append_rows(tmp_path, "bid_results", rows), str(tmp_path / "out")
        )
        return [tuple(row.values()) for row in collect_rows(job.catch_up())]

    wins = [
        (1, "B/1001", "W", "1"),
        (2, "B/2001", "W", "2"),
        (3, "B/2002", "W", "1e200"),
    ]
    assert ingest(*wins) == [("w", 3, 1e200, at(3))]
    assert ingest((4, "B/2002", "Other", "5")) == [("w", 2, 3, at(2))]


def test_stream_uses_rocksdb_state_store_and_restores_session_config(
    spark, odd_tables, tmp_path
):
    query = EvaluationIngestionJob(spark, odd_tables, str(tmp_path)).start()
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("job", [RepeatWinnersJob, BidFlagsJob, ListingResultsJob])
def test_batch_with_late_key_reads_bounded_rows_as_history_grows(spark, tmp_path, job):
    def build_scrapes(id_filter: str, history_size: int):
        ids_df = spark.range(history_size + 50, numPartitions=1).filter(id_filter)
        return ids_df.selectExpr(
            *("id", "id AS result_id", "id AS eval_id", "false AS is_result"),
            *("printf('B/%07d', id) AS bid_id", "timestamp_seconds(id) AS scraped_at"),
            "if(id % 3 = 0, 'hot', printf('%07d limited', id DIV 10)) AS winner",
            *("1D AS winner_price", "winner AS vendor", "1D AS price"),
        )

    def count_rows_read(history_size: int) -> int:
        stream = job(spark, "no tables", str(tmp_path / str(history_size)))
        stream.store(0, build_scrapes(f"id < {history_size}", history_size))
        batch_df = stage_table(
            build_scrapes(f"id = 5 OR id >= {history_size}", history_size)
        )
        with measure_rows_read(spark) as get_rows_read:
            stream.store(1, batch_df)
        return get_rows_read()

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert 51 < count_rows_read(200_000) < 1.5 * count_rows_read(20_000)
