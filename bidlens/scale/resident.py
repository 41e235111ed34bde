"""Caching for the static side of a join that is repeated in every iteration of a job."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.scale.staging import get_shuffle_partitions, stage_with_metrics

# A key with more rows than this is salted into buckets of about this size.
PART_ROWS = 20_000


class CachedPartitionedTable:
    """A staged table that is partitioned and sorted by `key` once, and cached in a `with` block.

    Each iteration then shuffles only the other side of the join. A cached partition lost to an
    executor failure is recomputed from the staged table.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        bucket_counts = rows.groupBy(key).agg(
            *alias_columns(_parts=f"ceil(count(*) / {PART_ROWS})")
        )
        self._hot, metrics = stage_with_metrics(
            bucket_counts.filter("_parts > 1"), keys="count(*)"
        )
        self._has_hot_keys = metrics["keys"] > 0
        self._rows = (
            self._with_part(rows, f"pmod(xxhash64({', '.join(rows.columns)}), _parts)")
            .repartition(get_shuffle_partitions(rows.sparkSession), key, "_part")
            .sortWithinPartitions(key, "_part")
        )

    def __enter__(self) -> Self:
        self._rows.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows.unpersist()

    def with_values(self, values: DataFrame) -> DataFrame:
        """Left join the cached rows to `values`, which must have at most one row per key."""
        replicated_df = self._with_part(values, "explode(sequence(0L, _parts - 1))")
        return self._rows.join(replicated_df, [self._key, "_part"], "left").drop(
            "_part"
        )

    def _with_part(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        if self._has_hot_keys:
            # Small enough to broadcast: there is at most one hot key per `PART_ROWS` rows.
            sized_df = rows.join(F.broadcast(self._hot), self._key, "left").fillna(
                1, ["_parts"]
            )
        else:
            sized_df = rows.withColumn("_parts", F.lit(1))
        return sized_df.withColumn("_part", F.expr(salt_expr)).drop("_parts")
