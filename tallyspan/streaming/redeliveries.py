"""Streaming deduplication of events, regardless of how often or how late they are redelivered.

Tracking every event in Spark's state store would make the state unbounded, so batches are
deduplicated against the output table instead. A redelivery has the same date as the original
event, so only the batch's date partitions are read. A single shuffle co-locates an event's
deliveries with its stored row and clusters the data for writing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, octet_length, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tallyspan.joins import prefilter_by_keys
from tallyspan.schemas import DELIVERY, EVENT_DEDUP_KEY
from tallyspan.storage.tables import Table
from tallyspan.storage.warehouse import Warehouse
from tallyspan.streaming.runner import Batch, build_batch_writer

BYTES_PER_TASK = 128 << 20

_BYTES_WITHOUT_TEXT = 100
_N_SLOTS = 1024


def unique_events(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated events."""
    return warehouse.table("unique_events", DELIVERY, ["event_date"], ["client"])


def drop_redelivered(warehouse: Warehouse, deliveries: DataFrame) -> DataStreamWriter:
    """Build a writer that appends each event to `unique_events` on its first delivery."""
    output = unique_events(warehouse)

    def process_batch(batch: Batch) -> None:
        if batch.is_new_to(output):
            events = _deduplicate_by_day(_union_with_stored(batch.rows, output))
            output.append(
                events.filter(~col("is_stored")), batch.receipt, is_clustered=True
            )

    return build_batch_writer(warehouse, "drop_redelivered", deliveries, process_batch)


def _union_with_stored(deliveries: DataFrame, output: Table) -> DataFrame:
    """Union `deliveries` with the stored events they may duplicate, flagged by `is_stored`."""
    incoming = deliveries.withColumn("is_stored", lit(False))
    days = set(output.partitions())
    if days:
        days &= set(output.partitions_of(deliveries))
    if not days:
        return incoming
    candidates = deliveries.filter(col("event_date").cast("string").isin(days))
    stored = prefilter_by_keys(
        output.read(days), candidates, ["event_date", "user_id", "ts"]
    )
    stored_keys = stored.select(*EVENT_DEDUP_KEY, lit(True).alias("is_stored"))
    return incoming.unionByName(stored_keys, allowMissingColumns=True)


def _deduplicate_by_day(df: DataFrame) -> DataFrame:
    """Deduplicate events into size-bounded partitions, each covering a few days or part of one.

    If the duplicates of one event would exceed the task size, pre-aggregate them map-side first.
    """
    key_hash = xxhash64(*EVENT_DEDUP_KEY)
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    row_size = octet_length(concat_ws("", *string_cols)) + _BYTES_WITHOUT_TEXT
    buckets = df.groupBy(pmod(key_hash, lit(_N_SLOTS))).agg(F.sum(row_size))
    bucket_sizes = [n_bytes for _, n_bytes in buckets.collect()]
    if max(bucket_sizes, default=0) > sum(bucket_sizes) / _N_SLOTS + BYTES_PER_TASK:
        df = _merge_duplicates(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, sum(bucket_sizes) // BYTES_PER_TASK + 1)
    # Also grouping by `key_hash` lets Spark reuse the range partitioning without another shuffle.
    return _merge_duplicates(
        df.repartitionByRange(n_tasks, "event_date", "client", key_hash), key_hash
    )


def _merge_duplicates(df: DataFrame, *extra_keys: Column) -> DataFrame:
    events = df.groupBy(*EVENT_DEDUP_KEY, *extra_keys).agg(
        F.min("arrived_at").alias("arrived_at"), F.max("is_stored").alias("is_stored")
    )
    return events.select(*EVENT_DEDUP_KEY, "arrived_at", "is_stored")
