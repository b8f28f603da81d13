"""Queries that build and maintain the usage stores and state tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyspan.functions.lookback import days_before, in_window
from tallyspan.functions.times import is_late, utc_literal
from tallyspan.operators import last_seen
from tallyspan.plans import incremental, removal, results, screening, stores
from tallyspan.queries.inputs import AS_OF, usage_events
from tallyspan.sources.minute_files import read_files_in_range
from tallyspan.sources.tables import read_table, table_path
from tallyspan.storage.warehouse import Warehouse


def build_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily usage store from all events and return its contents."""
    warehouse = Warehouse.fresh(spark)
    stores.build_daily_usage(warehouse, usage_events(spark, tables_dir))
    return warehouse.daily_usage.read()


def build_local_daily_usage(
    spark: SparkSession, tables_dir: str, reprocessed_day: date = date(2024, 11, 3)
) -> DataFrame:
    """Build the usage store by local date, reprocess one event date, and return the store."""
    warehouse = Warehouse.fresh(spark)
    events = usage_events(spark, tables_dir)
    tenants = read_table(spark, tables_dir, "tenants")
    stores.report_missing_zones(warehouse, events, tenants)
    stores.merge_local_usage(warehouse, events, tenants)
    reprocessed_events = events.filter(col("event_date") == reprocessed_day)
    stores.merge_local_usage(warehouse, reprocessed_events, tenants)
    return warehouse.local_daily_usage.read()


def clients_without_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return clients that have events but fall back to UTC, with the reason for each."""
    events = usage_events(spark, tables_dir)
    tenants = read_table(spark, tables_dir, "tenants")
    return stores.report_missing_zones(Warehouse.fresh(spark), events, tenants)


def update_last_seen(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the last-seen state for `as_of` from the prior day's state and one day of events."""
    warehouse = Warehouse.fresh(spark)
    events = usage_events(spark, tables_dir)
    incremental.save_last_seen(warehouse, events, days_before(as_of, 1))
    return incremental.advance_last_seen(
        warehouse, events.filter(in_window(as_of, 1)), as_of
    )


def measures_from_last_seen(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute all measures from the updated last-seen state without rescanning events."""
    return last_seen.compute_measures_from_state(
        update_last_seen(spark, tables_dir, as_of)
    )


def retain_year(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Apply one-year retention to a store of all events and report row counts before and after."""
    store = Warehouse.fresh(spark).deliveries
    store.replace(usage_events(spark, tables_dir))
    return removal.apply_retention(store, as_of)


def merge_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge late events into a daily usage store built from on-time events and report inserts."""
    warehouse = Warehouse.fresh(spark)
    events = usage_events(spark, tables_dir)
    is_late_event = is_late(col("arrived_at"), col("event_date"))
    stores.build_daily_usage(warehouse, events.filter(~is_late_event))
    return stores.merge_late_events(warehouse, events.filter(is_late_event))


def restate_late_results(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Restate published results to include events that missed the cutoff and return the changes."""
    warehouse = Warehouse.fresh(spark)
    events = usage_events(spark, tables_dir)
    run_at = incremental.get_run_cutoff(as_of)
    on_time_events = events.filter(col("arrived_at") < utc_literal(run_at))
    results.publish_measures(warehouse, on_time_events, as_of)
    return results.restate(warehouse, events, as_of, run_at).drop("as_of")


def apply_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the counted usage store after minute files are replaced, added or deleted."""
    warehouse = Warehouse.fresh(spark)
    files = read_files_in_range(spark, table_path(tables_dir, "minute_files"))
    stores.build_counted_usage(warehouse, files)
    stores.apply_file_changes(
        warehouse, files, read_table(spark, tables_dir, "file_changes")
    )
    return warehouse.counted_usage.read()


def erase_users(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the daily usage store after applying user erasure requests."""
    return _build_warehouse_after_erasure(spark, tables_dir, as_of).daily_usage.read()


def erasure_log(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the number of stored rows matched by each erasure request."""
    return removal.erasure_log(
        _build_warehouse_after_erasure(spark, tables_dir, as_of)
    ).read()


def filter_automated_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's peak minute and whether their events were quarantined as automated."""
    return screening.screen_automated_users(
        Warehouse.fresh(spark), usage_events(spark, tables_dir)
    )


def _build_warehouse_after_erasure(
    spark: SparkSession, tables_dir: str, as_of: date
) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    stores.build_daily_usage(warehouse, usage_events(spark, tables_dir))
    removal.erase_users(
        warehouse, read_table(spark, tables_dir, "erasure_requests"), as_of
    )
    return warehouse
