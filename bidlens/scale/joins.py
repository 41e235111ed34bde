"""Skew-resistant joins and per-key rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.columns import ColumnOrName


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to `other`, which has few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream step relies on the join's partitioning. Joining back an
    aggregate on its grouping key, or grouping by the join key afterwards, silently prevents that.
    The extra hash key forces dedicated shuffles for the join, so it can always be split, and it
    lets the sort compare numbers instead of strings with long common prefixes.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(other.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"join keys differ in type and would hash apart: {mismatched_keys}"
        )
    key_hash = F.xxhash64(*keys)
    join_keys = ["_route", *keys]
    hashed_df = rows.withColumn("_route", key_hash)
    if how != "inner":
        return hashed_df.join(
            other.withColumn("_route", key_hash), join_keys, how
        ).drop("_route")
    # Spark badly underestimates the size of `rows` from its compressed files. Use a left join
    # and a filter, because the outer side of a join cannot be broadcast.
    joined_df = hashed_df.join(
        other.withColumns({"_route": key_hash, "_match": key_hash}), join_keys, "left"
    )
    return joined_df.filter("_match <=> _route").drop("_route", "_match")


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most `n`
    rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {n}")


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`."""
    return get_top_n_per_key(rows, keys, order_by, 1).drop("place")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key."""
    return get_first_per_key(rows, keys, [F.desc(column) for column in order_by])
