"""Shared source, checkpoint and execution helpers for streaming jobs.

Each job is a function that returns a configured writer. After a restart, Spark replays the last
batch with the same batch ID. Tables commit that ID atomically with the batch's rows, so every
batch is applied exactly once.

No job sets a watermark: events can arrive months late, device clocks can be a year ahead, and
no event may be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyspan.settings import NO_FILE_AGE_LIMIT_OPTIONS, preferring
from tallyspan.storage.tables import Metadata, Table
from tallyspan.storage.warehouse import Warehouse

MAX_BATCH_FILES = 5_000

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch of the streaming job named `job`."""

    job: str
    number: int
    rows: DataFrame

    @property
    def receipt(self) -> Metadata:
        """Commit metadata that marks this batch as written to a table."""
        return {self.job: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to `table`."""
        last_batch_id = table.manifest().notes.get(self.job, -1)
        if last_batch_id > self.number:
            raise RuntimeError(f"the checkpoint of {self.job} is older than its tables")
        return last_batch_id < self.number


def read_landing(
    spark: SparkSession,
    landing: str,
    schema: str,
    max_batch_files: int = MAX_BATCH_FILES,
) -> DataFrame:
    """Stream each Parquet file in `landing` once, with at most `max_batch_files` per batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_batch_files
    )
    return reader.options(**NO_FILE_AGE_LIMIT_OPTIONS).parquet(landing)


def get_checkpoint_path(warehouse: Warehouse, job_name: str) -> str:
    """Return a job's checkpoint path, next to its tables because neither is usable alone."""
    return f"{warehouse.root}/checkpoints/{job_name}"


def build_batch_writer(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[Batch], None],
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` on each micro-batch."""
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", get_checkpoint_path(warehouse, job_name))
        .foreachBatch(lambda df, batch_id: process_batch(Batch(job_name, batch_id, df)))
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, **trigger: str | bool
) -> StreamingQuery:
    """Start a job with off-heap state and a trigger such as `processingTime="5 minutes"`."""
    with preferring(spark, _ROCKSDB_STATE_STORE_CONF):
        return writer.trigger(**trigger).start()


def run_available(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    start(spark, writer, availableNow=True).awaitTermination()
