"""Utilities for reading file streams and running streaming jobs that write to tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialmart.files import Location
from dialmart.scratch import Materialize, scratch_tables
from dialmart.streaming.table import StreamTable

# Maximum micro-batch size when processing a backlog.
BYTES_PER_BATCH = 256 * 2**30

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = Lock()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a directory or a single file as a stream with an explicit schema."""
    if Location(spark, path).require().is_file():
        # The file source only accepts directories and globs, so use a glob matching just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.load(path, file_format)


@dataclass(frozen=True)
class StreamJob:
    """A source stream, its target table, and an optional transform from micro-batch to changes.

    ``to_changes`` receives the batch DataFrame, the batch ID, and a function that materializes
    DataFrames to scratch storage for the duration of the batch.
    """

    stream: DataFrame
    table: StreamTable
    to_changes: Callable[[DataFrame, int, Materialize], DataFrame] | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, at an interval such as ``"5 minutes"`` or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", self.table.progress_path)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.stream.sparkSession):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the target table."""
        self.start().awaitTermination()
        return self.table.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # A replay of a committed batch must still run, or the stream's state would not advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_tables(self.table.spark) as materialize:
            changes = (
                self.to_changes(batch_df, batch_id, materialize)
                if self.to_changes
                else batch_df
            )
            self.table.commit(
                batch_id, changes if self.table.shard is None else materialize(changes)
            )


def run_chain(jobs: Sequence[StreamJob], every: str | None = None) -> None:
    """Run jobs that each feed the next, either until caught up or at an interval until one fails."""
    if every is None:
        for job in jobs:
            job.start().awaitTermination()
        return
    streams = jobs[0].table.spark.streams
    streams.resetTerminated()
    with ExitStack() as stack:
        for job in jobs:
            stack.callback(job.start(every).stop)
        streams.awaitAnyTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block, unless a state store is already configured.

    Without a watermark, state outgrows the heap. A query copies the session config on startup.
    """
    with _STREAM_START_LOCK:
        if spark.conf.get(_STATE_STORE_SETTING, None):
            yield
            return
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            spark.conf.unset(_STATE_STORE_SETTING)
