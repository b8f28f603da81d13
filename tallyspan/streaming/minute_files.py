"""Streaming jobs over minute files, provided as rows with `path` and `content` columns."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub
from pyspark.sql.streaming import DataStreamWriter

from tallyspan.functions.lookback import YEAR_DAYS
from tallyspan.functions.times import day_column
from tallyspan.plans.ingest import parsed_events
from tallyspan.plans.stores import count_usage
from tallyspan.schemas import USAGE_FIELDS, USAGE_KEY
from tallyspan.sources.tables import repartition_if_small
from tallyspan.storage.tables import KeyedTable
from tallyspan.storage.warehouse import Warehouse
from tallyspan.streaming.runner import Batch, build_batch_writer


def ingest_files(warehouse: Warehouse, files: DataFrame) -> DataStreamWriter:
    """Upsert each file's event counts into `counted_usage` by event date, exactly once."""
    counted_usage = warehouse.counted_usage

    def upsert_batch(batch: Batch) -> None:
        if batch.is_new_to(counted_usage.table):
            with parsed_events(warehouse, repartition_if_small(batch.rows)) as events:
                counted_usage.upsert(count_usage(events.rows), batch.receipt)

    return build_batch_writer(warehouse, "ingest_files", files, upsert_batch)


def live_last_seen(warehouse: Warehouse) -> KeyedTable:
    """Return the table of last-seen dates per usage key for the year up to the latest event."""
    table = warehouse.table(
        "live_last_seen", f"client STRING, {USAGE_FIELDS}, last_seen DATE"
    )
    return KeyedTable(table, {"last_seen": F.max})


def track_last_seen(warehouse: Warehouse, files: DataFrame) -> DataStreamWriter:
    """Keep `live_last_seen` up to date.

    The state is rewritten to evict expired keys only when a batch advances the latest event date.
    """
    state = live_last_seen(warehouse)

    def upsert_batch(batch: Batch) -> None:
        if batch.is_new_to(state.table):
            with parsed_events(warehouse, repartition_if_small(batch.rows)) as events:
                updates = events.rows.select(
                    *USAGE_KEY, col("event_date").alias("last_seen")
                )
                _merge_last_seen(state, updates, batch)

    return build_batch_writer(warehouse, "track_last_seen", files, upsert_batch)


def _merge_last_seen(state: KeyedTable, updates: DataFrame, batch: Batch) -> None:
    prev_max_date = date.fromisoformat(
        state.table.manifest().notes.get("newest_date", str(date.min))
    )
    max_date = max(
        prev_max_date, updates.agg(F.max("last_seen")).first()[0] or prev_max_date
    )
    metadata = {**batch.receipt, "newest_date": str(max_date)}
    is_unexpired = col("last_seen") > date_sub(day_column(max_date), YEAR_DAYS)
    if max_date > prev_max_date:
        unexpired = state.table.read().unionByName(updates).filter(is_unexpired)
        state.table.overwrite(state.combined(unexpired), metadata)
    else:
        state.upsert(state.combined(updates.filter(is_unexpired)), metadata)
