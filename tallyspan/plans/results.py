"""Jobs that publish, backfill and restate the results table."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from tallyspan.functions.lookback import (
    DEFAULT_WINDOWS,
    Windows,
    validate_windows,
    in_window,
)
from tallyspan.functions.times import utc_literal
from tallyspan.joins import join_lookup, join_null_safe
from tallyspan.operators.last_seen import get_last_seen_by_run
from tallyspan.operators.measures import (
    compute_all_measures,
    find_changed_results,
    compute_measures_from_ages,
)
from tallyspan.schemas import RESULT_KEY
from tallyspan.storage.housekeeping import archive_unused_folders
from tallyspan.storage.scratch import staged
from tallyspan.storage.updates import replace_client_days
from tallyspan.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish(warehouse: Warehouse, as_of: date, results: DataFrame) -> DataFrame:
    """Overwrite one run date's results for all clients and return the published rows."""
    table = warehouse.results
    table.put(as_of, results)
    archive_unused_folders(table)
    return table.read([as_of])


def publish_for_clients(
    warehouse: Warehouse, client_runs: DataFrame, results: DataFrame
) -> None:
    """Overwrite results for only the (`client`, `as_of`) pairs in `client_runs`."""
    replace_client_days(warehouse.results, results, client_runs)
    archive_unused_folders(warehouse.results)


def publish_measures(
    warehouse: Warehouse,
    events: DataFrame,
    as_of: date,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute and publish all measures for one run date."""
    return publish(warehouse, as_of, compute_all_measures(events, as_of, windows))


def read_published_results(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Read the results for a run date, raising `LookupError` if none were published."""
    if str(as_of) not in warehouse.results.partitions():
        raise LookupError(f"no results were published for {as_of}")
    return warehouse.results.read([as_of])


def catch_up(
    warehouse: Warehouse,
    events: DataFrame,
    first_run: date,
    last_run: date,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Backfill the unpublished run dates in a range and return the results for the whole range.

    A run date is complete once its partition is published, so a restart resumes at the date that
    was interrupted. The year of events is scanned once, however many dates are missing.
    """
    windows = validate_windows(windows)
    if last_run < first_run:
        raise ValueError(
            f"the last run date {last_run} is before the first, {first_run}"
        )
    run_dates = [
        first_run + timedelta(days=n) for n in range((last_run - first_run).days + 1)
    ]
    published_dates = warehouse.results.partitions()
    missing_dates = [as_of for as_of in run_dates if str(as_of) not in published_dates]
    if missing_dates:
        with staged(
            get_last_seen_by_run(events, missing_dates, windows[-1])
        ) as history:
            for index, as_of in enumerate(missing_dates):
                age = datediff(lit(as_of), col("last_seen")[index])
                ages = history.withColumns({"as_of": lit(as_of), "age": age})
                publish(warehouse, as_of, compute_measures_from_ages(ages, windows))
                log.info("caught up on %s", as_of)
    return warehouse.results.read(run_dates)


def restate(
    warehouse: Warehouse,
    events: DataFrame,
    as_of: date,
    published_at: datetime,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Restate a run date's results to include events that arrived at or after `published_at`.

    Only accounts with late events are recomputed, and only clients with changes are rewritten.
    Returns the changed results, which are also saved as a report.
    """
    windows = validate_windows(windows)
    recent_events = events.filter(in_window(as_of, windows[-1]))
    late_events = recent_events.filter(col("arrived_at") >= utc_literal(published_at))
    published = read_published_results(warehouse, as_of)
    account_key = ("client", "account_id")
    with staged(late_events.select(*account_key).distinct()) as accounts:
        restated = compute_all_measures(
            join_lookup(recent_events, accounts, account_key, "left_semi"),
            as_of,
            windows,
        )
        changes = warehouse.save_report(
            f"restated/{as_of}", find_changed_results(published, restated)
        )
    client_runs = changes.select("client", "as_of").distinct()
    affected_results = join_lookup(
        published, client_runs, client_runs.columns, "left_semi"
    )
    unchanged = join_null_safe(
        affected_results, changes.select(*RESULT_KEY), RESULT_KEY, "left_anti"
    )
    corrected = changes.select(*RESULT_KEY, col("n_restated").alias("n"))
    publish_for_clients(warehouse, client_runs, unchanged.unionByName(corrected))
    return changes
