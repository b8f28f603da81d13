"""Daily job that reads raw minute files, then publishes and exports the results.

The run date is always passed in, never read from the system clock. Runs are idempotent:
rerunning, or restarting after a failure at any point, overwrites only that run's output.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyspan.functions.lookback import (
    DEFAULT_WINDOWS,
    Windows,
    validate_windows,
    validate_windows_within_year,
)
from tallyspan.joins import join_lookup
from tallyspan.operators import local_time
from tallyspan.operators.last_seen import compute_measures_from_state
from tallyspan.operators.measures import compute_all_measures, compute_overall_measures
from tallyspan.plans.deliveries import check_window_coverage
from tallyspan.plans.ingest import parsed_events
from tallyspan.plans.results import publish, publish_for_clients
from tallyspan.plans.stores import merge_local_usage, report_missing_zones
from tallyspan.plans.views import register_events
from tallyspan.plans.year import YearSnapshot, build_year_last_seen, roll_forward
from tallyspan.schemas import EVENT_COLUMNS
from tallyspan.sources.minute_files import (
    filter_valid_events,
    read_files_in_range,
    parse_documents,
)
from tallyspan.storage.csv_export import export_results
from tallyspan.storage.scratch import checkpoint_to_scratch
from tallyspan.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunResult:
    """The published results of a daily run and the yearly snapshot they were computed from."""

    results: DataFrame
    year: YearSnapshot


def run_daily(
    warehouse: Warehouse,
    input_root: str,
    as_of: date,
    windows: Windows = DEFAULT_WINDOWS,
    csv_root: str | None = None,
    export_root: str | None = None,
) -> DailyRunResult:
    """Roll the yearly snapshot forward to `as_of`, publish its measures and export them as CSV.

    The first run loads the full year. Later runs are incremental: they read only the days missing
    from the latest snapshot and merge them into its last-seen state, which is used to compute
    the measures. Client windows with no day folder are logged. Results are written in parallel,
    so an output folder may contain several CSV files.
    """
    windows = validate_windows_within_year(windows)
    check_window_coverage(warehouse.spark, input_root, as_of, windows)
    snapshot = roll_forward(warehouse, input_root, as_of, csv_root)
    log.info(
        "built %s from %s",
        snapshot.span.name,
        snapshot.source.name if snapshot.source else "raw files",
    )
    results = publish(
        warehouse,
        as_of,
        compute_measures_from_state(build_year_last_seen(warehouse, snapshot), windows),
    )
    output_root = export_root or warehouse.export_root
    export_results(results, output_root, lambda client: as_of, one_file_each=False)
    return DailyRunResult(results, snapshot)


def run_daily_local(
    warehouse: Warehouse,
    input_root: str,
    tenants: DataFrame,
    run_at: datetime,
    windows: Windows = DEFAULT_WINDOWS,
    read_from: date = date.min,
    export_root: str | None = None,
) -> DataFrame:
    """Run the daily job using each client's local date at the UTC timestamp `run_at`.

    Day folders dated `read_from` or later are merged into the local daily usage store. Measures
    are computed from that store, so later runs only need to read recent folders.
    """
    windows = validate_windows(windows)
    store = warehouse.local_daily_usage
    with parsed_events(
        warehouse, read_files_in_range(warehouse.spark, input_root, read_from)
    ) as batch:
        report_missing_zones(warehouse, batch.rows, tenants)
        merge_local_usage(warehouse, batch.rows, tenants)

    usage = store.read(
        _filter_days_in_lookback(store.partitions(), run_at, windows[-1])
    )
    clients = usage.select("client").union(tenants.select("client")).distinct()
    run_dates = checkpoint_to_scratch(
        local_time.with_zone(clients, tenants).select(
            "client", local_time.local_run_date(run_at).alias("as_of")
        )
    )
    usage_with_as_of = join_lookup(
        usage.withColumnRenamed("local_date", "event_date"), run_dates, ["client"]
    )
    publish_for_clients(
        warehouse,
        run_dates,
        compute_all_measures(usage_with_as_of, col("as_of"), windows),
    )

    published = warehouse.results.read(warehouse.results.partitions_of(run_dates))
    results = join_lookup(published, run_dates, ["client", "as_of"], "left_semi")
    output_root = export_root or warehouse.export_root
    export_results(
        results, output_root, dict(run_dates.collect()).get, one_file_each=False
    )
    return results


def compute_single_day_usage(
    spark: SparkSession, input_root: str, day: date
) -> DataFrame:
    """Compute measures from a single day's folders and register their events as a view."""
    events = filter_valid_events(
        parse_documents(read_files_in_range(spark, input_root, day, day))
    )
    register_events(events.select("path", *EVENT_COLUMNS, "further_fields"))
    totals = compute_overall_measures(events)
    return totals.select("client", lit(day).alias("event_date"), *totals.columns[1:])


def _filter_days_in_lookback(
    days: list[str], run_at: datetime, days_back: int
) -> list[str]:
    """Drop days older than the lookback, with a margin for clients whose date is behind UTC."""
    return [
        day for day in days if day >= str(run_at.date() - timedelta(days=days_back + 2))
    ]
