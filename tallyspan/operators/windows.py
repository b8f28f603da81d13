"""Distinct counts for all lookback windows in a single pass.

Each row has an `age` in days, and counts are stored as arrays with one element per window. Rows
are exploded per window only after aggregation, so events are never duplicated.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, posexplode

from tallyspan.functions.lookback import event_age_days, count_by_window, in_window


def filter_to_lookback(
    events: DataFrame, as_of: date | Column, days_back: int
) -> DataFrame:
    """Filter events to the `days_back` days before `as_of` and add an `age` column."""
    return events.filter(in_window(as_of, days_back)).withColumn(
        "age", event_age_days(as_of)
    )


def min_age_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with the `age` of its latest event."""
    return df.groupBy(*keys).agg(F.min("age").alias("age"))


def tally(
    ages: DataFrame,
    keys: Sequence[str],
    count_columns: Mapping[str, str],
    windows: Sequence[int],
) -> DataFrame:
    """Compute each group's minimum `age` and per-window counts of non-null values.

    `count_columns` maps output names to input columns, whose values must be unique within a group.
    """
    counts = [
        count_by_window(column, windows).alias(name)
        for name, column in count_columns.items()
    ]
    return ages.groupBy(*keys).agg(F.min("age").alias("age"), *counts)


def count_distinct_by_window(
    df: DataFrame,
    keys: Sequence[str],
    count_columns: Mapping[str, str],
    windows: Sequence[int],
) -> DataFrame:
    """Deduplicate each counted column's values within each group, then count them with `tally`."""
    columns = list(count_columns.values())
    grouped = df.groupingSets([[*keys, column] for column in columns], *keys, *columns)
    return tally(grouped.agg(F.min("age").alias("age")), keys, count_columns, windows)


def explode_windows(
    df: DataFrame, windows: Sequence[int], *array_columns: str
) -> DataFrame:
    """Explode to one row per group and non-empty window.

    Each column in `array_columns` is replaced by its element for that window.
    """
    return (
        df.select("*", posexplode(lit(list(windows))).alias("slot", "days_back"))
        .filter(col("age") <= col("days_back"))
        .withColumns({name: col(name)[col("slot")] for name in array_columns})
        .drop("slot", "age")
    )


def with_window_ranges(run_dates: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Explode each `as_of` row to one row per window, adding `days_back` and `from_date`."""
    ranges = run_dates.withColumn("days_back", explode(lit(list(windows))))
    return ranges.withColumn("from_date", date_sub("as_of", col("days_back")))
