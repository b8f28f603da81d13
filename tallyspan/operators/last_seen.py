"""Last-seen state: the latest date per usage key, enough to compute all windows for a run date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, lit, when

from tallyspan.functions.lookback import (
    DEFAULT_WINDOWS,
    YEAR_DAYS,
    Windows,
    in_date_range,
    days_before,
    in_window,
    validate_windows_within_year,
)
from tallyspan.operators.measures import compute_measures_from_ages
from tallyspan.schemas import DAILY_USAGE_COLUMNS, USAGE_KEY

STATE_COLUMNS = ("client", "as_of", *USAGE_KEY[1:], "last_seen", "change")


def build_state(events: DataFrame, as_of: date) -> DataFrame:
    """Build the state for `as_of` from scratch, using each key's latest date in the rolling year."""
    last_seen = (
        events.filter(in_window(as_of, YEAR_DAYS))
        .groupBy(*USAGE_KEY)
        .agg(F.max("event_date").alias("last_seen"))
    )
    state = last_seen.withColumns({"as_of": lit(as_of), "change": lit("inserted")})
    return state.select(*STATE_COLUMNS)


def merge_state(state: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Advance `state` to `as_of` by upserting `events` and expiring keys older than a year.

    `change` records whether each key was `inserted`, `updated` or `kept`.
    """
    previous_state = state.select(
        *USAGE_KEY, "last_seen", col("last_seen").alias("seen_before")
    )
    updates = events.filter(col("event_date") < as_of).select(
        *USAGE_KEY, col("event_date").alias("last_seen")
    )
    change_type = (
        when(col("seen_before").isNull(), "inserted")
        .when(col("last_seen") > col("seen_before"), "updated")
        .otherwise("kept")
    )
    return (
        previous_state.unionByName(updates, allowMissingColumns=True)
        .groupBy(*USAGE_KEY)
        .agg(
            F.max("last_seen").alias("last_seen"),
            F.max("seen_before").alias("seen_before"),
        )
        .filter(col("last_seen") >= days_before(as_of, YEAR_DAYS))
        .withColumns({"as_of": lit(as_of), "change": change_type})
        .select(*STATE_COLUMNS)
    )


def compute_measures_from_state(
    state: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute all measures for the state's run date without reading any events."""
    ages = state.withColumn("age", datediff("as_of", "last_seen"))
    return compute_measures_from_ages(ages, validate_windows_within_year(windows))


def get_last_seen_by_run(
    events: DataFrame, run_dates: Sequence[date], days_back: int
) -> DataFrame:
    """Return a `last_seen` array per usage key, with its latest date before each of `run_dates`."""
    event_date = col("event_date")
    last_seen = array(
        *(F.max(when(event_date < as_of, event_date)) for as_of in run_dates)
    )
    events_in_range = events.filter(
        in_date_range(days_before(min(run_dates), days_back), max(run_dates))
    )
    return events_in_range.groupBy(*USAGE_KEY).agg(last_seen.alias("last_seen"))


def compact_history(events: DataFrame, as_of: date) -> DataFrame:
    """Compact events to the fewest rows that preserve the measures for `as_of` and later run dates.

    Only each key's latest date before `as_of` is needed. All dates on or after `as_of` are kept,
    because collapsing them would lose dates that intermediate runs still need to count.
    """
    upcoming_date = when(col("event_date") >= as_of, col("event_date"))
    return (
        events.filter(col("event_date") >= days_before(as_of, YEAR_DAYS))
        .groupBy(*USAGE_KEY, upcoming_date.alias("upcoming"))
        .agg(F.max("event_date").alias("event_date"))
        .select(*DAILY_USAGE_COLUMNS)
    )
