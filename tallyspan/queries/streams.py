"""Queries that run each streaming job by replaying a full table in micro-batches."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyspan.queries.inputs import AS_OF
from tallyspan.sources.tables import TABLE_SCHEMAS, read_table, table_path
from tallyspan.storage.warehouse import Warehouse
from tallyspan.streaming import alerts, measures, minute_files, periods, redeliveries
from tallyspan.streaming.replay import replay


def stream_ingest_minute_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all minute files and return the counted usage store."""
    warehouse = _replay_into_warehouse(
        spark, tables_dir, "minute_files", minute_files.ingest_files
    )
    return warehouse.counted_usage.read()


def stream_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all minute files and return the last-seen state for the rolling year."""
    warehouse = _replay_into_warehouse(
        spark, tables_dir, "minute_files", minute_files.track_last_seen
    )
    return minute_files.live_last_seen(warehouse).read()


def stream_usage_measures(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Stream all events and return the live result table for `as_of`."""
    warehouse = _replay_into_warehouse(
        spark, tables_dir, "usage_events", measures.track_measures, as_of
    )
    return measures.live_results(warehouse, as_of).read().drop("part")


def stream_drop_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all events and return them with redeliveries deduplicated."""
    warehouse = _replay_into_warehouse(
        spark, tables_dir, "usage_events", redeliveries.drop_redelivered
    )
    return redeliveries.unique_events(warehouse).read()


def stream_hourly_module_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all events and return distinct user and activity counts per module and hour."""
    warehouse = _replay_into_warehouse(
        spark, tables_dir, "usage_events", periods.count_hourly_usage
    )
    return periods.hourly_usage(warehouse).read().drop("month")


def stream_close_local_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each local day's user count at close, final user count and late row count."""
    tenants = read_table(spark, tables_dir, "tenants")
    warehouse = _replay_into_warehouse(
        spark, tables_dir, "usage_events", periods.close_local_days, tenants
    )
    return periods.closed_days(warehouse).read().drop("month")


def stream_silent_account_alerts(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Stream all events and return the inactivity alerts (14 days or more) that remain valid."""
    warehouse = _replay_into_warehouse(
        spark, tables_dir, "usage_events", alerts.watch_accounts, as_of
    )
    return alerts.read_inactivity_alerts(warehouse, as_of)


def _replay_into_warehouse(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    job: Callable[..., DataStreamWriter],
    *arguments: object,
) -> Warehouse:
    """Replay all of `table` through `job` into a new warehouse and return the warehouse."""
    warehouse = Warehouse.fresh(spark)
    replay(
        spark,
        table_path(tables_dir, table),
        TABLE_SCHEMAS[table],
        lambda stream: job(warehouse, stream, *arguments),
        landing=f"{warehouse.root}/landing",
    )
    return warehouse
