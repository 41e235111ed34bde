"""Test that the skew-handling operators match naive implementations and distribute the work."""

import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bidlens.scale import resident
from bidlens.scale.graphs import connected_components, find_k_core_edges
from bidlens.scale.joins import get_latest_per_key, skew_join
from bidlens.scale.order_statistics import (
    compute_grouped_median,
    get_lowest_prices,
    compute_global_median,
)
from bidlens.scale.ordered import with_previous, with_running_totals, with_streak_ids
from bidlens.scale.overlap import find_frequent_pairs, find_shared_groups
from bidlens.scale.staging import (
    batch_stages,
    release_staged,
    new_scratch_path,
    stage_table,
    stage_and_release_intermediates,
)
from tests.support.graph_rules import components, k_core_edges
from tests.support.metering import live_tables
from tests.support.rows import session_settings

pytestmark = pytest.mark.usefixtures("scattered")

_random = Random(3)
SERIES = {
    key: [_random.choice([None, 1, 1, 1, 2, 7]) for _ in range(length)]
    for key, length in {"a": 1, "hot": 200, "m": 2, "z": 30}.items()
} | {"flat": [5] * 150, "nulls": [None] * 3}


@pytest.fixture
def series(spark):
    rows = [
        (key, idx, value)
        for key, values in SERIES.items()
        for idx, value in enumerate(values)
    ]
    return spark.createDataFrame(
        Random(1).sample(rows, len(rows)), "key string, at int, value int"
    )


def collect_by_key(df, column: str) -> dict:
    values_by_key = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row["at"]):
        values_by_key[row["key"]].append(row[column])
    return values_by_key


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_running_totals_span_partition_boundaries(series):
    totals_df = with_running_totals(series.fillna(0), ["key"], ["at"], ["value"])
    prefix_sums = {
        key: [0, *accumulate(v or 0 for v in values)] for key, values in SERIES.items()
    }
    assert collect_by_key(totals_df, "value_before") == {
        key: s[:-1] for key, s in prefix_sums.items()
    }
    assert collect_by_key(totals_df, "value_total") == {
        key: s[-1:] * (len(s) - 1) for key, s in prefix_sums.items()
    }


def test_previous_value_spans_partition_boundaries(series):
    actual = collect_by_key(with_previous(series, ["key"], ["at"], "value"), "previous")
    assert actual == {key: [None, *values[:-1]] for key, values in SERIES.items()}


def test_streaks_span_partition_boundaries(series):
    actual = collect_by_key(
        with_streak_ids(series, ["key"], ["at"], ["value"]), "stretch"
    )
    assert actual == {
        key: [
            streak_id
            for streak_id, (_, streak) in enumerate(groupby(values), 1)
            for _ in streak
        ]
        for key, values in SERIES.items()
    }


def test_median_is_exact(series):
    values_df = series.selectExpr("key", "double(value * (at % 37)) AS value")
    non_null = {
        k: [v * (n % 37) for n, v in enumerate(values) if v]
        for k, values in SERIES.items()
    }
    medians_df = compute_grouped_median(values_df, ["key"], "value")
    actual = {key: (n, median) for key, n, median in medians_df.collect()}
    assert actual == {
        key: (len(v), statistics.median(v)) for key, v in non_null.items() if v
    }
    global_row = compute_grouped_median(values_df, [], "value").first()
    assert global_row["median"] == statistics.median(sum(non_null.values(), []))


@pytest.mark.parametrize("count", [0, 1, 2, 7, 30_000, 30_001])
def test_global_median_is_exact_with_skewed_values_and_nulls(spark, count):
    value_expr = f"CASE WHEN id >= {count} THEN NULL WHEN id % 3 = 0 THEN 7 ELSE sqrt(id) END AS value"
    values = [7 if n % 3 == 0 else n**0.5 for n in range(count)]
    actual = compute_global_median(
        spark.range(count + 5).selectExpr(value_expr), "value", count
    )
    assert actual == (
        pytest.approx(statistics.median(values), rel=1e-14) if count else None
    )


def test_lowest_prices_with_and_without_ties(spark):
    prices = {"tied": [100.0, 900.0, 100.0], "one": [None, 5.0], "none": [None, None]}
    rows = [(key, price) for key, values in prices.items() for price in values]
    price_counts_df = (
        spark.createDataFrame(rows, "key string, price double")
        .groupBy("key", "price")
        .count()
    )
    assert {
        key: tuple(lowest)
        for key, *lowest in get_lowest_prices(price_counts_df, ["key"]).collect()
    } == {
        "tied": (100, 900, 100),
        "one": (5, None, None),
        "none": (None, None, None),
    }


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, low_skew_thresholds):
        counts_df = skewed_df.groupBy("key").count()
        for join_fn, expect_split in ((skew_join, True), (type(skewed_df).join, False)):
            sums_df = (
                join_fn(skewed_df, counts_df, ["key"])
                .groupBy("key")
                .agg(F.expr("sum(id * count) AS s"))
            )
            assert (
                "skew=true" in get_final_plan(sums_df.filter("s = 1"))
            ) is expect_split


def test_skew_join_does_not_broadcast_skewed_side(spark):
    skewed_df = spark.createDataFrame([(1,), (1,), (None,), (-1,)], "id long")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        joined_df = skew_join(stage_table(skewed_df), spark.range(100_000), ["id"])
        assert "BuildRight" in get_final_plan(joined_df)
    assert [row.id for row in joined_df.collect()] == [1, 1]


def test_cached_partitioned_table_is_balanced_and_not_reshuffled(spark, monkeypatch):
    monkeypatch.setattr(resident, "PART_ROWS", 20)
    skewed_df = stage_table(
        spark.range(4000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    )
    values_df = spark.range(3000).selectExpr("id AS key", "id + 1 AS value")
    with resident.CachedPartitionedTable(skewed_df, "key") as table:
        table.with_values(values_df).count()
        joined_df = table.with_values(values_df).withColumn(
            "task", F.spark_partition_id()
        )
        plan_above_cache = get_final_plan(joined_df).split("InMemoryTableScan")[0]
        actual = joined_df.collect()
    assert "Exchange" not in plan_above_cache
    assert sorted(row.id for row in actual) == list(range(4000))
    assert all(row.value == (row.key + 1 if row.key < 3000 else None) for row in actual)
    assert max(Counter(row.task for row in actual).values()) < 1400


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_latest_per_key_applies_window_group_limit_before_shuffle(series):
    pre_shuffle_plan = get_final_plan(
        get_latest_per_key(series, ["key"], ["at"])
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("at_least", [1, 2, 4])
def test_frequent_pairs_match_brute_force(spark, at_least):
    rng = Random(at_least)
    groups = [rng.sample(range(14), rng.randint(1, 6)) for _ in range(50)]
    groups += [rng.sample(range(150), 90) for _ in range(5)]
    rows = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    memberships_df = stage_table(spark.createDataFrame(rows, "group int, member int"))
    cooccurrences = [
        (*pair, n)
        for n, group in enumerate(groups)
        for pair in combinations(sorted(group), 2)
    ]
    expected = {
        p: n for p, n in Counter(c[:2] for c in cooccurrences).items() if n >= at_least
    }

    pairs_df = stage_table(find_frequent_pairs(memberships_df, at_least))
    assert {
        (row.member_a, row.member_b): row.shared for row in pairs_df.collect()
    } == expected
    shared_groups_df = find_shared_groups(pairs_df, memberships_df).select(
        "member_a", "member_b", "group"
    )
    assert sorted(map(tuple, shared_groups_df.collect())) == sorted(
        c for c in cooccurrences if c[:2] in expected
    )


def test_large_groups_are_counted_without_enumerating_pairs(spark):
    large_groups_df = spark.range(200_000).selectExpr(
        "id % 2 AS group", "id DIV 2 AS member"
    )
    small_group_df = spark.createDataFrame([(7, 1), (7, 2)], large_groups_df.schema)
    pairs_df = find_frequent_pairs(large_groups_df.union(small_group_df), 3).select(
        "member_a", "member_b", "shared"
    )
    assert list(map(tuple, pairs_df.collect())) == [(1, 2, 3)]


def test_connected_components_of_long_chain_star_and_isolated_edges(spark):
    edges = [(n, n + 1) for n in range(200)] + [(999, n) for n in range(300, 340)]
    edges += [(501, 500), (500, 501), (600, 601)]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert {
        row.node: (row.component, row.members) for row in components_df.collect()
    } == {
        node: (min(nodes), len(nodes)) for nodes in components(edges) for node in nodes
    }


@pytest.mark.parametrize(
    ("length", "task_links"), [(24, 0), (24, 16), (5000, 1_000_000)]
)
def test_k_core_converges_regardless_of_peeling_depth(spark, length, task_links):
    clique = list(combinations(range(4), 2))
    tail_edges = [(n - offset, n) for n in range(4, length) for offset in (1, 2)]
    edges_df = stage_table(spark.createDataFrame(clique + tail_edges, "a int, b int"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with live_tables() as table_counts:
            actual = find_k_core_edges(edges_df, 3, task_links).collect()
    assert sorted(map(tuple, actual)) == clique
    assert len(table_counts) >= 10 and max(table_counts) <= 4


def test_k_core_of_random_graph_matches_reference(spark):
    rng = Random(1)
    edges = sorted({tuple(sorted(rng.sample(range(60), 2))) for _ in range(115)})
    k_core_df = find_k_core_edges(spark.createDataFrame(edges, "a int, b int"), 3)
    assert (
        [] < sorted(map(tuple, k_core_df.collect())) == k_core_edges(edges, 3) != edges
    )


def test_staging_releases_intermediates_and_keeps_result(spark):
    with live_tables() as table_counts:
        result_df = stage_and_release_intermediates(
            lambda: stage_table(stage_table(spark.range(3)))
        )
        assert stage_table(result_df).count() == 3
        release_staged(result_df, spark.range(1))
        stage_table(spark.range(1))
    assert table_counts[-5:] == [table_counts[-5] + delta for delta in (0, 1, 2, 1, 1)]


def test_staged_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in file for file in stage_table(spark.range(3)).inputFiles()
    )


def test_batch_cleans_up_only_its_own_staged_tables(spark):
    existing_df = stage_table(spark.range(3))
    with batch_stages():
        file = Path(stage_table(existing_df).inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists() and existing_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "stage")
