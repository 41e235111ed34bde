"""Exact medians and lowest values for groups of any size."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.scale.joins import get_top_n_per_key
from bidlens.scale.ordered import with_running_totals


def compute_grouped_median(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the count `n` and exact `median` of the non-null values for each key that has any.

    Spark's `median` holds all distinct values of a group in one task's memory. This function
    counts each distinct value first, then finds the middle ranks with a running total of the
    counts. When `n` is even, the two middle values are averaged.
    """
    non_null_df = df.filter(f"{column} IS NOT NULL").withColumn("_all", F.lit(True))
    group_keys = list(keys) or ["_all"]
    value_counts = non_null_df.groupBy(*group_keys, column).count()
    return (
        with_running_totals(value_counts, group_keys, [column], ["count"])
        .filter("count_total BETWEEN 2 * count_before AND 2 * (count_before + count)")
        .groupBy(*group_keys)
        .agg(*alias_columns(n="max(count_total)", median=f"avg({column})"))
        .drop("_all")
    )


def compute_global_median(df: DataFrame, column: str, count: int) -> float | None:
    """Compute the exact median of a column with `count` non-null values in two scans and no sort.

    A quantile sketch bounds the middle ranks, then the values within the bounds are counted. Both
    the sketch and the bounded range hold O(sqrt(`count`)) values.
    """
    if not count:
        return None
    non_null_df = df.select(F.col(column).alias("value")).filter("value IS NOT NULL")
    accuracy = max(math.isqrt(count), 100)
    margin = min(2 / accuracy + 2 / count, 0.5)
    bounds = F.approx_percentile("value", [0.5 - margin, 0.5 + margin], accuracy)
    low, high = non_null_df.agg(bounds).first()[0]
    value_counts = (
        non_null_df.filter(F.col("value") <= high)
        .groupBy(F.greatest("value", F.lit(low)))
        .count()
    )
    values, counts = zip(*sorted(value_counts.collect()))
    lower, upper = (
        next(
            value
            for value, running_count in zip(values, accumulate(counts))
            if running_count > rank
        )
        for rank in ((count - 1) // 2, count // 2)
    )
    return lower if lower == upper else lower / 2 + upper / 2


def get_lowest_prices(price_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the lowest non-null prices per key, given the `count` of each distinct `price`.

    `l1` and `l2` are the two lowest distinct prices. `runner_up` is the second-lowest price
    including ties: prices 100, 100, 900 give l1 100, l2 900 and runner_up 100.
    """
    return (
        get_top_n_per_key(price_counts, keys, [F.asc_nulls_last("price")], 2)
        .groupBy(*keys)
        .agg(
            *alias_columns(
                l1="min(price)",
                l2="min(price) FILTER (WHERE place = 2)",
                runner_up="min(price) FILTER (WHERE place = 2 OR count > 1)",
            )
        )
    )
