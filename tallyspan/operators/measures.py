"""The three usage measures.

    activities  distinct activities per account, user and module
    modules     distinct modules per account and user
    uniques     distinct users per account

Nulls are valid grouping keys but are never counted, so a group with only null values has a count
of 0. Each measure rolls up the groups of the previous one, so all three share one aggregation of
the events. That aggregation uses the finest grain, which avoids skew from large accounts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyspan.functions.evaluation import prevent_column_pruning
from tallyspan.functions.lookback import DEFAULT_WINDOWS, Windows, validate_windows
from tallyspan.joins import join_null_safe
from tallyspan.operators.windows import (
    filter_to_lookback,
    min_age_per_key,
    explode_windows,
    tally,
)
from tallyspan.schemas import RESULT_KEY, USAGE_KEY


@dataclass(frozen=True)
class Measure:
    """A distinct count of the `counted` column per client and `group`."""

    name: str
    group: tuple[str, ...]
    counted: str
    count_column: str


ACTIVITIES = Measure(
    "activities", ("account_id", "user_id", "module"), "activity", "n_activities"
)
MODULES = Measure("modules", ("account_id", "user_id"), "module", "n_modules")
UNIQUES = Measure("uniques", ("account_id",), "user_id", "n_users")
MEASURES = (ACTIVITIES, MODULES, UNIQUES)


def compute_measure(
    events: DataFrame, measure: Measure, as_of: date, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute one measure for every client and window, reading only the required columns."""
    windows = validate_windows(windows)
    keys = ("client", *measure.group)
    ages = min_age_per_key(
        filter_to_lookback(events, as_of, windows[-1]), (*keys, measure.counted)
    )
    counts = tally(ages, keys, {measure.count_column: measure.counted}, windows)
    return explode_windows(counts, windows, measure.count_column).select(
        "client",
        lit(as_of).alias("as_of"),
        "days_back",
        *measure.group,
        measure.count_column
    )


def compute_all_measures(
    events: DataFrame, as_of: date | Column, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute all measures in long format. `as_of` may be a column that varies by client."""
    windows = validate_windows(windows)
    recent_events = filter_to_lookback(events, as_of, windows[-1]).withColumn(
        "as_of", lit(as_of)
    )
    return compute_measures_from_ages(
        min_age_per_key(recent_events, ("as_of", *USAGE_KEY)), windows
    )


def compute_measures_from_ages(ages: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Compute long-format results from one `age` row per `as_of` and usage key.

    Rows whose age is null or exceeds the longest window are ignored.
    """
    results = []
    for measure in MEASURES:
        keys = ("client", "as_of", *measure.group)
        counts = tally(ages, keys, {"n": measure.counted}, windows)
        ages = counts.select(*keys, prevent_column_pruning("age", "n"))
        results.append(
            explode_windows(ages, windows, "n").withColumn("measure", lit(measure.name))
        )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
    return unioned.select(*RESULT_KEY, "n")


def compute_overall_measures(events: DataFrame) -> DataFrame:
    """Compute all measures, treating all of `events` as a single window."""
    single_window = events.withColumns({"as_of": lit(None).cast("date"), "age": lit(1)})
    ages = min_age_per_key(single_window, ("as_of", *USAGE_KEY))
    return compute_measures_from_ages(ages, (1,)).drop("as_of", "days_back")


def compute_measures_since(events: DataFrame, since: date) -> DataFrame:
    """Compute all measures for events on or after `since`, with no end date."""
    totals = compute_overall_measures(events.filter(col("event_date") >= since))
    return totals.select("client", lit(since).alias("since_date"), *totals.columns[1:])


def select_measure(results: DataFrame, measure: Measure) -> DataFrame:
    """Select one measure from long-format results, using the `compute_measure` output schema."""
    return results.filter(col("measure") == measure.name).select(
        "client",
        "as_of",
        "days_back",
        *measure.group,
        col("n").alias(measure.count_column)
    )


def find_changed_results(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Return restated results that are new or changed, with `n_published` and `n_restated`."""
    joined = join_null_safe(
        restated.withColumnRenamed("n", "n_restated"),
        published.withColumnRenamed("n", "n_published"),
        RESULT_KEY,
        "left",
    )
    changed = joined.filter(~col("n_published").eqNullSafe(col("n_restated")))
    return changed.select(*RESULT_KEY, "n_published", "n_restated")
