"""Tests for Hilbert indexing, shard balance, and shard pruning with filters on any dimension."""

from collections import Counter
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from bidlens.functions.columns import create_literal_df
from bidlens.llm import sharding
from bidlens.llm.sharding import hilbert_index, hilbert_shards
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted


def assert_balanced_contiguous_shards(rows: list[dict], num_shards: int) -> None:
    sizes = Counter(row["shard"] for row in rows)
    assert {sizes[shard] - len(rows) // num_shards for shard in range(num_shards)} <= {
        0,
        1,
    }
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert [(row["shard"], row["slot"]) for row in rows] == expected_slots
    assert all(a["curve_index"] <= b["curve_index"] for a, b in pairwise(rows))


@pytest.mark.parametrize(("count", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3), (5, 2)])
def test_hilbert_index_covers_grid_with_unit_steps_and_contiguous_subcubes(
    spark, count, bits
):
    coords = [
        F.expr(f"int(shiftright(id, {axis * bits}) % {1 << bits})")
        for axis in range(count)
    ]
    grid_df = spark.range(1 << count * bits).select(
        hilbert_index(coords, bits), F.array(*coords)
    )
    indices, points = zip(*sorted(grid_df.collect()))
    assert indices == tuple(range(len(points)))
    assert {sum(abs(x - y) for x, y in zip(a, b)) for a, b in pairwise(points)} == {1}
    for level in range(1, bits):
        cubes = [[x >> level for x in point] for point in points]
        assert (
            sum(a != b for a, b in pairwise(cubes)) == (1 << count * (bits - level)) - 1
        )


def test_filter_on_either_dimension_prunes_most_files(spark, tmp_path, scattered):
    dimension_exprs = ("pow(id % 64, 3) AS x", "printf('%02d', id DIV 64) AS y")
    grid_df = spark.range(4096).selectExpr("id", *dimension_exprs)
    shard_dir = str(tmp_path / "shards")
    sharding.write_shards(
        hilbert_shards(grid_df, ["x", "y"], 16, ["id"]), shard_dir, ["x", "y"]
    )
    stored_df = spark.read.parquet(shard_dir)
    assert_balanced_contiguous_shards(collect_sorted(stored_df, "shard", "slot"), 16)
    shard_bounds = sharding.compute_shard_bounds(stored_df, ["x", "y"]).collect()
    assert sum(bounds.x.low <= 20**3 <= bounds.x.high for bounds in shard_bounds) == 4
    assert sum(bounds.y.low <= "50" <= bounds.y.high for bounds in shard_bounds) == 4

    expected = collect_sorted(
        stored_df.filter("x BETWEEN 8000 AND 27000 AND y >= '40'"), "id"
    )
    matching_partitions = {f"shard={row['shard']}" for row in expected}
    # Deliberately corrupt all other shards so the read fails unless they are pruned.
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        if file.parent.name not in matching_partitions:
            file.write_bytes(b"no Parquet")
    result_df = sharding.read_shards(
        spark, shard_dir, {"x": (8000, 27_000), "y": ("40", None)}
    )
    assert len(matching_partitions) == 2 and collect_sorted(result_df, "id") == expected


@pytest.mark.parametrize("values", [[], [None, None, 1, 1, 2, 3]])
def test_shards_round_trip_with_nulls_colliding_columns_or_empty_input(
    spark, tmp_path, values
):
    input_df = create_literal_df(spark, list(enumerate(values)), "box int, `x.y` int")
    docs_df = corpus.with_colliding_columns(input_df, "layout")
    shard_dir = str(tmp_path / "shards")
    with pytest.raises(FileNotFoundError):
        sharding.read_shards(spark, shard_dir, {})
    sharding.write_shards(
        hilbert_shards(docs_df, ["x.y", "box"], 4, ["box"]), shard_dir, ["x.y", "box"]
    )
    all_rows = collect_sorted(sharding.read_shards(spark, shard_dir, {}), "box")
    assert [row["x.y"] for row in all_rows] == values
    for high in (0, 2):
        actual = collect_sorted(
            sharding.read_shards(spark, shard_dir, {"x.y": (None, high)}), "box"
        )
        assert [row["x.y"] for row in actual] == [x for x in values if x and x <= high]


def test_skewed_cell_is_split_independently_of_input_partitioning(spark, scattered):
    skewed_df = spark.range(1000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 37) AS x", "id % 2 AS y"
    )
    first, second = (
        collect_sorted(
            hilbert_shards(skewed_df.repartition(n), ["x", "y"], 24, ["id"]),
            "shard",
            "slot",
        )
        for n in (1, 7)
    )
    assert_balanced_contiguous_shards(first, 24)
    assert first == second and len(first) == 1000


def test_balances_shards_by_weight(spark):
    input_df = spark.range(3000).selectExpr(
        "id", "id % 100 AS x", "nullif(id % 100, 5) AS bytes"
    )
    sharded_df = hilbert_shards(input_df, ["x"], 7, ["id"], "bytes")
    weights = dict(
        sharded_df.groupBy("shard").agg(F.expr("sum(greatest(bytes, 1))")).collect()
    )
    assert sorted(weights) == list(range(7))
    assert max(weights.values()) - min(weights.values()) <= 2 * 99


def test_handles_edge_case_rows_and_colliding_columns(spark):
    numbers = [None, float("nan"), float("inf"), -0.0, 0.0, 0.0, -1.5, 1e300, None]
    rows = [
        (n or None, EDGE_CASE_TEXTS[n], x, date(2025, 1, 1 + n), None)
        for n, x in enumerate(numbers)
    ]
    schema = "doc_id long, text string, `x.y` double, day date, nothing string"
    docs_df = corpus.with_colliding_columns(
        create_literal_df(spark, rows * 2, schema), *sharding.SHARD_COLUMNS
    )
    sharded_df = hilbert_shards(
        docs_df, ["x.y", "day", "nothing", "row"], 24, ["doc_id"]
    )
    actual = collect_sorted(sharded_df, "shard", "slot")
    corpus.assert_colliding_columns_preserved(actual)
    assert_balanced_contiguous_shards(actual, 24)
    assert Counter(row["text"] for row in actual) == Counter(EDGE_CASE_TEXTS * 2)
    assert hilbert_shards(docs_df.limit(0), ["day"], 3, ["doc_id"]).count() == 0
