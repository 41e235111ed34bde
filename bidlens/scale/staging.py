"""Staging of intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from bidlens.functions.columns import alias_columns
from bidlens.sources.files import ManagedFolder

_application_folders: dict[tuple[str, str | None], str] = {}
_batch_staging_folders: ContextVar[list[ManagedFolder]] = ContextVar("stages_of_batch")
_staged_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new address under `spark.checkpoint.dir` that lasts until the application ends."""
    return ManagedFolder(spark, _get_application_folder(spark), purpose).address


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        folder = ManagedFolder(
            spark, checkpoint_dir or _get_local_temp_folder(sc.master), "bidlens"
        )
        folder.keep_until_exit()
        _application_folders[cache_key] = folder.address
    return _application_folders[cache_key]


def _get_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def stage_table(rows: DataFrame) -> DataFrame:
    """Materialise the rows as a Parquet table that survives executor loss.

    This truncates lineage like `checkpoint()`. It also enables column pruning in downstream
    steps, and gives the planner the actual size instead of an estimate that grows with
    every join in a loop.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, _get_application_folder(spark), "stage")
    _batch_staging_folders.get([]).append(folder)
    rows.write.parquet(folder.address)
    staged_df = spark.read.schema(rows.schema).parquet(folder.address)
    _staged_table_folders[staged_df] = folder
    return staged_df


def stage_with_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Stage the rows and compute the given SQL aggregates in the same pass."""
    observation = Observation()
    return (
        stage_table(rows.observe(observation, *alias_columns(**metrics))),
        observation.get,
    )


def stage_with_surrogate_key(rows: DataFrame, column: str) -> DataFrame:
    """Stage the rows with a unique numeric surrogate key to shuffle in place of a long key.

    The IDs are not consecutive and vary between runs; on sorted input they increase in sort order.
    """
    return stage_table(
        rows.select("*", *alias_columns(**{column: "monotonically_increasing_id()"}))
    )


def release_staged(*tables: DataFrame) -> None:
    """Delete staged tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _staged_table_folders.pop(table, None):
            folder.remove()


def stage_and_release_intermediates(build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build` and delete the intermediate tables it staged."""
    outer_folders = _batch_staging_folders.get([])
    with batch_stages():
        staged_df = stage_table(build())
        outer_folders.append(_batch_staging_folders.get().pop())
    return staged_df


@contextmanager
def batch_stages() -> Iterator[None]:
    """Delete tables staged inside the block on exit, so they do not accumulate in a long run."""
    token = _batch_staging_folders.set([])
    try:
        yield
    finally:
        for folder in _batch_staging_folders.get():
            folder.remove()
        _batch_staging_folders.reset(token)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than cores, to parallelise downstream parsing.

    Pages and JSON compress so well that one split can hold minutes of work. A scan with
    enough splits, such as any large table, is returned unchanged. Pass only scans: getting the
    partition count of any other plan would trigger its shuffles.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for steps that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
