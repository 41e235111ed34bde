"""Parquet tables written incrementally by batch, for merges and streaming sinks.

Each batch is committed as one version of a `VersionedOutput`, numbered by batch ID. A failure
mid-batch leaves the table unchanged, and a replay of a committed batch is skipped.

A batch normally writes only its own rows. Compaction is tiered: every `FAN_IN`-th version of a
tier is merged with the others and promoted to the next tier. A row is thus rewritten only a
logarithmic number of times, and a reader opens a logarithmic number of folders.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.scale.joins import skew_join
from bidlens.scale.key_ranges import build_key_range_filter
from bidlens.scale.staging import batch_stages, stage_table
from bidlens.sources.versions import VersionedOutput, Version

FAN_IN = 8
# A lookup reads whole Parquet pages, so they are kept small.
PAGE_ROWS = 1000

_TIER = "tier"
_writer_version_cache: ContextVar[dict[str, list[Version]]] = ContextVar(
    "versions_of_writer"
)


class BatchWriter:
    """The single writer of a set of tables for the duration of a run.

    Lists each table's commit markers once and caches the live versions, so the cost of a batch
    does not grow with the number of earlier batches.
    """

    def __init__(self):
        self._versions: dict[str, list[Version]] = {}

    @contextmanager
    def batch(self, batch_id: int) -> Iterator[None]:
        """Open a context for writing one batch; its staged data is removed on exit."""
        for cached in self._versions.values():
            cached[:] = get_live_versions(cached, batch_id) + [
                v for v in cached if v.number >= batch_id
            ]
        token = _writer_version_cache.set(self._versions)
        try:
            with batch_stages():
                yield
        finally:
            _writer_version_cache.reset(token)


def get_live_versions(
    versions: Sequence[Version], before: int | None = None
) -> list[Version]:
    """Return the versions not compacted into or replaced by a later one, oldest first."""
    live = []
    for version in versions:
        if before is None or version.number < before:
            live = [
                v for v in live if _get_tier(version) <= _get_tier(v) < math.inf
            ] + [version]
    return live


def _get_tier(version: Version) -> float:
    """Return the compaction tier, or infinity for a full snapshot that replaces earlier versions."""
    return (
        int(version.note.removeprefix(_TIER))
        if version.note.startswith(_TIER)
        else math.inf
    )


class BatchTable:
    """A stored table whose rows are looked up by `keys`."""

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], schema: str
    ):
        self._spark = spark
        self._output = VersionedOutput(spark, folder)
        self._keys = list(keys)
        self._schema = schema

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or None if there is none."""
        return max((version.number for version in self._versions()), default=None)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot before the given batch."""
        if versions := self._live(before):
            return self._resolve(versions).drop("_batch", "_removed")
        # The filter tells the optimizer that the table is empty, so joins with it cost nothing.
        return self._spark.createDataFrame([], self._schema).filter("false")

    def rows_for(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored rows that match `lookup_df` on the leading key columns it contains.

        Rows are stored in key order, so Parquet statistics skip all but the pages near those keys.
        """
        rows = self.read(before)
        if not self._live(before):
            return rows
        join_keys = [key for key in self._keys if key in lookup_df.columns]
        keys_df = lookup_df.select(*join_keys).distinct()
        return skew_join(
            rows.filter(build_key_range_filter(keys_df, join_keys[0])),
            keys_df,
            join_keys,
            "left_semi",
        )

    def _versions(self) -> list[Version]:
        cache = _writer_version_cache.get({})
        if self._output.folder not in cache:
            cache[self._output.folder] = self._output.versions()
        return cache[self._output.folder]

    def _live(self, before: int | None = None) -> list[Version]:
        return get_live_versions(self._versions(), before)

    def _store(self, batch_id: int, rows: DataFrame) -> None:
        if self.has_batch(batch_id):
            return
        versions = self._versions()
        live = get_live_versions(versions)
        tier_counts = Counter(map(_get_tier, live))
        tier = next(tier for tier in count() if tier_counts[tier] < FAN_IN - 1)
        rows = rows.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        if to_compact := [version for version in live if _get_tier(version) < tier]:
            rows = self._scan(to_compact).unionByName(
                stage_table(rows), allowMissingColumns=True
            )
            # The hash lets the rows of a hot key span several files.
            rows = self._compact(rows).repartitionByRange(
                *self._keys, F.hash(*rows.columns)
            )
        with self._output.publishing(f"{_TIER}{tier}", batch_id) as path:
            sorted_df = rows.sortWithinPartitions(*self._keys)
            sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
                path
            )
        versions.append(Version.at(path))

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._schema}, _batch bigint, _removed boolean"
        )
        return reader.parquet(*(version.path for version in versions))

    def _compact(self, rows: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting batches; all of them by default."""
        return rows

    def _resolve(self, versions: Sequence[Version]) -> DataFrame:
        """Merge the versions into a single snapshot of the table."""
        return self._scan(versions)


class AppendTable(BatchTable):
    """An append-only table to which each batch is written exactly once."""

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append the rows unless the batch is already committed."""
        self._store(batch_id, rows)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by the given batch."""
        versions = self._live(before=batch_id + 1)[-1:]
        return (
            self._scan(versions)
            .filter(f"_batch = {batch_id}")
            .drop("_batch", "_removed")
        )


class KeyedTable(BatchTable):
    """An upsert table in which a batch replaces all rows for each key it contains."""

    def replace(
        self, batch_id: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Replace all rows for each key in `rows`, and delete keys found only in `removed`."""
        if removed is not None:
            tombstones = removed.select(*self._keys).withColumn("_removed", F.lit(True))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self._store(batch_id, rows)

    def _compact(self, rows: DataFrame) -> DataFrame:
        latest_batches = rows.groupBy(*self._keys).agg(F.max("_batch").alias("_batch"))
        return skew_join(rows, latest_batches, [*self._keys, "_batch"]).select(
            *rows.columns
        )

    def _resolve(self, versions: Sequence[Version]) -> DataFrame:
        rows = self._scan(versions[:1])
        if versions[1:]:
            updates_df = self._scan(versions[1:])
            changed_keys = updates_df.select(*self._keys).distinct()
            unchanged_df = skew_join(rows, changed_keys, self._keys, "left_anti")
            rows = self._compact(updates_df).unionByName(unchanged_df)
        return rows.filter("_removed IS NULL")


def refresh_affected_keys(
    log: AppendTable,
    table: KeyedTable,
    batch_id: int,
    batch_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch to the log, then recompute the table's rows for the keys in that batch.

    `transform` receives every logged row for those keys, so the result does not depend on
    arrival order or batch boundaries.
    """
    if table.has_batch(batch_id):
        return
    log.append(batch_id, batch_df)
    new_rows = log.read_batch(batch_id)
    table.replace(
        batch_id,
        transform(new_rows.unionByName(log.rows_for(new_rows, before=batch_id))),
    )
