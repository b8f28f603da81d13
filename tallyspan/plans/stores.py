"""Jobs that load the daily usage stores and update them as events arrive or files change."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct

from tallyspan.joins import join_lookup
from tallyspan.operators.local_time import clients_without_zone, with_local_date
from tallyspan.schemas import DAILY_USAGE_COLUMNS
from tallyspan.sources.minute_files import event_files, parse_events
from tallyspan.storage.scratch import staged
from tallyspan.storage.updates import insert_missing, replace_client_days
from tallyspan.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_CLIENT_DAY_KEY = ["client", "event_date"]


def build_daily_usage(warehouse: Warehouse, events: DataFrame) -> None:
    """Overwrite the client-day partitions covered by `events` in the daily usage store."""
    usage = events.select(*DAILY_USAGE_COLUMNS).distinct()
    replace_client_days(warehouse.daily_usage, usage, events)


def merge_local_usage(
    warehouse: Warehouse, events: DataFrame, tenants: DataFrame
) -> None:
    """Merge `events` into the usage store by each client's local date.

    Source dates map many-to-many to local dates. The merge is therefore insert-only, so that
    reprocessing a source date cannot remove rows from a local date.
    """
    insert_missing(warehouse.local_daily_usage, with_local_date(events, tenants))


def report_missing_zones(
    warehouse: Warehouse, events: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Save and return the clients in `events` that have no valid time zone and fall back to UTC."""
    report = warehouse.save_report(
        "clients_without_zone", clients_without_zone(events, tenants)
    )
    if n_clients := report.count():
        log.warning(
            "%d clients have no valid time zone and are dated in UTC", n_clients
        )
    return report


def merge_late_events(warehouse: Warehouse, late_events: DataFrame) -> DataFrame:
    """Merge late events into the daily usage store and report row counts per client and day."""
    store = warehouse.daily_usage
    partitions = store.partitions_of(late_events)
    usage_before = store.read(partitions)
    insert_missing(store, late_events)
    return (
        count_rows_per_client_day(late_events, "n_late")
        .join(
            count_rows_per_client_day(usage_before, "n_before"), _CLIENT_DAY_KEY, "left"
        )
        .join(
            count_rows_per_client_day(store.read(partitions), "n_after"),
            _CLIENT_DAY_KEY,
        )
        .fillna({"n_before": 0})
        .withColumn("n_inserted", col("n_after") - col("n_before"))
        .select(*_CLIENT_DAY_KEY, "n_late", "n_before", "n_inserted", "n_after")
    )


def build_counted_usage(warehouse: Warehouse, files: DataFrame) -> None:
    """Overwrite the client-day partitions covered by minute `files` in the counted usage store."""
    usage = count_usage(parse_events(files))
    replace_client_days(warehouse.counted_usage.table, usage, event_files(files))


def apply_file_changes(
    warehouse: Warehouse, files: DataFrame, changes: DataFrame
) -> None:
    """Apply file put and delete notifications to the counted usage store.

    `files` holds the files as they were before `changes`. Each affected client-day partition is
    recomputed from its current files, so reapplying the same changes is idempotent.
    """
    latest_changes = changes.groupBy("path").agg(
        max_by("content", struct("changed_at", "change_id")).alias("content")
    )
    with staged(
        event_files(changes).select(*_CLIENT_DAY_KEY).distinct()
    ) as affected_partitions:
        unchanged_files = (
            join_lookup(
                event_files(files), affected_partitions, _CLIENT_DAY_KEY, "left_semi"
            )
            .transform(
                join_lookup, latest_changes.select("path"), ["path"], "left_anti"
            )
            .select("path", "content")
        )
        current_files = unchanged_files.unionByName(
            latest_changes.dropna(subset="content")
        )
        usage = count_usage(parse_events(current_files))
        replace_client_days(warehouse.counted_usage.table, usage, affected_partitions)


def count_usage(events: DataFrame) -> DataFrame:
    """Aggregate events into daily usage rows with an `n_events` count."""
    return events.groupBy(*DAILY_USAGE_COLUMNS).agg(count("*").alias("n_events"))


def count_rows_per_client_day(df: DataFrame, count_column: str) -> DataFrame:
    """Return the row count per client and day as `count_column`."""
    return df.groupBy(*_CLIENT_DAY_KEY).agg(count("*").alias(count_column))
