"""Tests that stored tables and merges are unaffected by batch boundaries, replays and crashes."""

from random import Random

import pytest

from bidlens.jobs.merging import ProcessedBids, ResultHistory
from bidlens.sources import batch_tables
from bidlens.sources.batch_tables import AppendTable, BatchWriter, KeyedTable
from bidlens.sources.tables import read_table
from bidlens.sources.versions import VersionedOutput
from tests.support.metering import measure_rows_read
from tests.support.rows import at, append_rows
from tests.support.stops import SimulatedCrash, stopping_before_marker

SCHEMA = "key int, value int"


@pytest.mark.parametrize(("fan_in", "folders"), [(2, 2), (3, 2), (8, 6)])
def test_keyed_table_matches_dict_model(spark, tmp_path, monkeypatch, fan_in, folders):
    monkeypatch.setattr(batch_tables, "FAN_IN", fan_in)
    table, model, rng = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA), {}, Random(4)
    expected_snapshots = [[]]
    for batch_no in range(6):
        updates = {
            key: [batch_no] * rng.randrange(3) for key in rng.sample(range(6), 4)
        }
        rows = [(key, value) for key, values in updates.items() for value in values]
        removed_keys_df = spark.createDataFrame([(key,) for key in updates], "key int")
        table.replace(batch_no, spark.createDataFrame(rows, SCHEMA), removed_keys_df)
        model |= updates
        expected_snapshots.append(
            sorted((key, value) for key, values in model.items() for value in values)
        )
    for batch_no, snapshot in enumerate(expected_snapshots):
        assert sorted(map(tuple, table.read(before=batch_no).collect())) == snapshot
    lookup_keys_df = spark.createDataFrame([(1,), (4,), (4,)], "key int")
    matched_rows = sorted(map(tuple, table.rows_for(lookup_keys_df).collect()))
    assert matched_rows == [row for row in expected_snapshots[-1] if row[0] in (1, 4)]
    assert (
        len(
            batch_tables.get_live_versions(
                VersionedOutput(spark, str(tmp_path)).versions()
            )
        )
        == folders
    )


def test_compaction_preserves_batch_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "FAN_IN", 2)
    table = AppendTable(spark, str(tmp_path), ["key"], SCHEMA)
    for batch_no in range(5):
        table.append(batch_no, spark.createDataFrame([(1, batch_no)], SCHEMA))
    assert sorted(row.value for row in table.read().collect()) == [0, 1, 2, 3, 4]
    assert [row.value for row in table.read_batch(3).collect()] == [3]


def test_append_is_idempotent_after_interrupted_write(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ["key"], SCHEMA)
    batch_df = spark.createDataFrame([(1, 1)], SCHEMA)
    with stopping_before_marker(tmp_path.name), pytest.raises(SimulatedCrash):
        table.append(0, batch_df)
    assert table.read().count() == 0
    for batch_no in (0, 0, 1, 0):
        table.append(batch_no, batch_df)
    assert table.read().count() == 2


def test_late_arriving_rows_are_merged_regardless_of_delay(spark, tmp_path):
    def ingest(*seconds: int, landed_seconds: int | None = None) -> list:
        rows = (
            dict(result_id=n, scraped_at=at(n), landed_at=at(landed_seconds or n))
            for n in seconds
        )
        append_rows(tmp_path, "bid_results", [{"bid_id": "b", **row} for row in rows])
        history = ResultHistory(spark, str(tmp_path / "out"))
        history.catch_up(read_table(spark, str(tmp_path), "bid_results"))
        return [(row.version_no, row.scrapes) for row in history.read().collect()]

    assert ingest(100) == [(1, 1)]
    assert ingest(99, 200) == [(1, 3)]
    assert ingest(201, landed_seconds=200) == [(1, 4)]
    assert ingest(-3_000_000) == [(1, 5)]
    assert ingest(99) == [(1, 5)]


def test_lookup_with_late_key_reads_bounded_rows_as_table_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "FAN_IN", 2)

    def count_rows_read(table_size: int) -> int:
        table = AppendTable(
            spark, str(tmp_path / str(table_size)), ["key"], "key string"
        )
        keys_df = spark.range(table_size, numPartitions=2).selectExpr(
            "printf('B/%07d', id) AS key", "id"
        )
        for batch_no in range(2):
            table.append(batch_no, keys_df.filter(f"id % 2 = {batch_no}").select("key"))
        matched_df = table.rows_for(
            keys_df.filter(f"id = 5 OR id >= {table_size - 300}").select("key")
        )
        with measure_rows_read(spark) as get_rows_read:
            assert matched_df.count() == 301
        return get_rows_read() - table_size

    assert 301 <= count_rows_read(400_000) <= 2 * count_rows_read(40_000) < 20_000


def test_writer_lists_commit_markers_once_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "FAN_IN", 2)
    calls = []
    original_versions = VersionedOutput.versions
    monkeypatch.setattr(
        VersionedOutput,
        "versions",
        lambda output: calls.append(1) or original_versions(output),
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    writer = BatchWriter()
    for batch_no in range(5):
        with writer.batch(batch_no):
            table.replace(batch_no, spark.sql(f"SELECT 1 AS key, {batch_no} AS value"))
            previous_values = [
                row.value for row in table.read(before=batch_no).collect()
            ]
        assert previous_values == [batch_no - 1][:batch_no]
    assert len(calls) == 1
