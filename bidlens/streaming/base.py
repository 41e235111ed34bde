"""Base class for streaming jobs: folder layout, query startup and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bidlens.functions.competition import LARGE_GAP_THRESHOLD
from bidlens.portal import DEFAULT_PORTAL, Portal
from bidlens.sources.batch_tables import BatchTable, BatchWriter
from bidlens.sources.tables import stream_table

# Streams keep state for every bid or evaluation seen, which is too large for the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob(ABC):
    """Streams the input tables in `tables` and writes its checkpoint and output to `folder`.

    After a restart, Spark replays the last batch with the same batch ID. The job's tables track
    their committed batches, so rows are neither lost nor duplicated.
    """

    spark: SparkSession
    tables: str
    folder: str
    files_per_batch: int | None = None
    gap_threshold: float = LARGE_GAP_THRESHOLD
    portal: Portal = DEFAULT_PORTAL

    @property
    @abstractmethod
    def table(self) -> BatchTable:
        """The job's main output table, written last in each batch."""

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame whose new or changed rows make up each batch."""

    @abstractmethod
    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    def follow(self, name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        return stream_table(self.spark, self.tables, name, self.files_per_batch)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or `availableNow` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream_writer = (
            self.updates()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(partial(self._store_once, BatchWriter()))
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.spark):
            return stream_writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the output table."""
        self.start().awaitTermination()
        return self.table.read()

    def _store_once(
        self, writer: BatchWriter, batch_df: DataFrame, batch_id: int
    ) -> None:
        if self.table.has_batch(batch_id):
            # The output is already committed, but the batch must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with writer.batch(batch_id):
            self.store(batch_id, batch_df)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any RocksDB configs the user left unset; a query copies them at startup."""
    with _start_lock:
        unset_keys = [
            key for key in ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, ROCKSDB_STATE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
