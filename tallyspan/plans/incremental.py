"""Incremental runs that resume from saved state instead of rescanning the full year.

Each run date has its own state version, derived from the most recent earlier one. A failed run
leaves the earlier state unchanged, and reruns are idempotent. Runs never delete state; use
`expire_states` for that.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyspan.functions.lookback import (
    DEFAULT_WINDOWS,
    Windows,
    validate_windows_within_year,
)
from tallyspan.functions.times import CLOSING_HOUR, utc_literal
from tallyspan.operators.last_seen import build_state, compact_history, merge_state
from tallyspan.operators.measures import compute_measures_from_ages
from tallyspan.operators.windows import filter_to_lookback
from tallyspan.plans.results import publish
from tallyspan.schemas import DAILY_USAGE_COLUMNS
from tallyspan.storage.tables import Table
from tallyspan.storage.warehouse import Warehouse


def get_run_cutoff(as_of: date) -> datetime:
    """Return the event arrival cutoff, in UTC, for the run on `as_of`."""
    return datetime.combine(as_of, time(CLOSING_HOUR))


def run_incremental(
    warehouse: Warehouse,
    deliveries: DataFrame,
    as_of: date,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Publish the measures for `as_of` from the previous run's state and newly arrived events.

    New arrivals are included regardless of event date: late events are merged in, and events dated
    `as_of` or later are kept in the state until a later run needs them.
    """
    windows = validate_windows_within_year(windows)
    state_table = warehouse.run_state
    arrived_at = col("arrived_at")
    events = deliveries.filter(arrived_at < utc_literal(get_run_cutoff(as_of)))
    previous_run = _find_previous_run_date(state_table, as_of)
    if previous_run:
        new_events = events.filter(
            arrived_at >= utc_literal(get_run_cutoff(previous_run))
        )
        events = (
            state_table.read([previous_run])
            .drop("as_of")
            .unionByName(new_events.select(*DAILY_USAGE_COLUMNS))
        )
    _save_state(
        state_table,
        as_of,
        compact_history(events, as_of).withColumn("as_of", lit(as_of)),
    )

    ages = filter_to_lookback(state_table.read([as_of]), as_of, windows[-1])
    return publish(warehouse, as_of, compute_measures_from_ages(ages, windows))


def save_last_seen(warehouse: Warehouse, events: DataFrame, as_of: date) -> DataFrame:
    """Build and save the last-seen state for `as_of` from scratch."""
    _save_state(warehouse.last_seen, as_of, build_state(events, as_of))
    return warehouse.last_seen.read([as_of])


def advance_last_seen(
    warehouse: Warehouse, new_events: DataFrame, as_of: date
) -> DataFrame:
    """Merge `new_events` into the previous last-seen state and save the result for `as_of`.

    The state stores only the latest date per key, so it is valid only for a run date later than
    every merged event date. Any other run date raises `ValueError`.
    """
    state_table = warehouse.last_seen
    previous_run = _find_previous_run_date(state_table, as_of)
    if previous_run is None:
        raise ValueError(f"no last-seen state earlier than {as_of} to continue from")
    if not new_events.filter(col("event_date") >= as_of).isEmpty():
        raise ValueError(f"the run date {as_of} must be later than every merged date")
    _save_state(
        state_table,
        as_of,
        merge_state(state_table.read([previous_run]), new_events, as_of),
    )
    return state_table.read([as_of])


def expire_states(warehouse: Warehouse, first_repeatable: date) -> None:
    """Drop the state partitions not needed by any run on or after `first_repeatable`."""
    for state_table in (warehouse.run_state, warehouse.last_seen):
        state_table.drop(
            [day for day in state_table.partitions() if day < str(first_repeatable)][
                :-1
            ]
        )


def _save_state(state_table: Table, as_of: date, state: DataFrame) -> None:
    """Save the state with a run marker that outlives it, so later runs can detect missing state."""
    state_table.put(as_of, state, {str(as_of): "ran"})


def _find_previous_run_date(state_table: Table, as_of: date) -> date | None:
    manifest = state_table.manifest()
    prior_runs = [
        day for day in (*manifest.partitions, *manifest.notes) if day < str(as_of)
    ]
    if prior_runs and max(prior_runs) not in manifest.partitions:
        raise LookupError(
            f"the run of {as_of} needs the state of {max(prior_runs)}, which is gone"
        )
    return date.fromisoformat(max(prior_runs)) if prior_runs else None
