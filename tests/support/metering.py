"""Context managers that measure a code block's resource usage from Spark session metrics."""

import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from py4j.protocol import Py4JJavaError

from bidlens.sources.files import ManagedFolder


def measure_rows_read(spark):
    """Yield a function to call after the block to get the rows read by its scans and ranges."""
    return _measure_metric(spark, lambda stage: stage.inputRecords())


def measure_shuffle_bytes(spark):
    """Yield a function to call after the block to get its total shuffle write bytes."""
    return _measure_metric(spark, lambda stage: stage.shuffleWriteBytes())


@contextmanager
def _measure_metric(spark, metric_fn):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()

    def get_stage_metric(stage_id: int) -> int:
        try:
            return metric_fn(jvm_sc.statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # In long sessions the status store evicts skipped stages first; they read no data.
            if "No stage with id" in str(error):
                return 0
            raise

    def get_total() -> int:
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        return sum(
            map(
                get_stage_metric,
                {stage_id for job in jobs for stage_id in job.stageIds},
            )
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield get_total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def live_tables():
    """Yield a list recording, as the block stages each table, how many of its earlier tables exist."""
    staged_paths = []
    live_counts = []
    original_init = ManagedFolder.__init__

    def init_and_count(folder: ManagedFolder, *args) -> None:
        live_counts.append(sum(path.exists() for path in staged_paths))
        original_init(folder, *args)
        staged_paths.append(Path(folder.address))

    with patch.object(ManagedFolder, "__init__", init_and_count):
        yield live_counts
