"""Lookback windows.

A window of `days_back` days covers `as_of - days_back <= event_date < as_of`. Windows are nested,
so a value occurs in a window exactly when its `age` (days since its latest event) is at most
`days_back`. Aggregating events to one age per value is therefore enough to compute all windows.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, datediff, expr, lit

from tallyspan.functions.times import day_column

# Lookback windows, in days, for which statistics are published.
DEFAULT_WINDOWS = (1, 3, 7, 14, 30, 90, 180, 365)
YEAR_DAYS = 365

Windows = int | Iterable[int]


def validate_windows(windows: Windows) -> tuple[int, ...]:
    """Return sorted, distinct window lengths; require one or more, each at least one day."""
    lengths = tuple(sorted({windows} if isinstance(windows, int) else set(windows)))
    if not lengths or lengths[0] < 1:
        raise ValueError(f"windows must be one day or longer, got {list(lengths)}")
    return lengths


def validate_windows_within_year(windows: Windows) -> tuple[int, ...]:
    """Validate lookback windows for jobs that retain only a rolling year of data."""
    lengths = validate_windows(windows)
    if lengths[-1] > YEAR_DAYS:
        raise ValueError(
            f"a window of {lengths[-1]} days exceeds the {YEAR_DAYS} days kept"
        )
    return lengths


def days_before(day: date, n_days: int) -> date:
    """Return the date `n_days` before `day`."""
    return day - timedelta(days=n_days)


def in_date_range(start: date | Column, end: date | Column) -> Column:
    """Build the predicate `start <= event_date < end`; literal dates allow predicate pushdown."""
    return (col("event_date") >= day_column(start)) & (
        col("event_date") < day_column(end)
    )


def in_window(as_of: date | Column, days_back: int) -> Column:
    """Check whether `event_date` falls within the `days_back` days before `as_of`."""
    return in_date_range(date_sub(lit(as_of), days_back), as_of)


def event_age_days(as_of: date | Column) -> Column:
    """Return the number of days from `event_date` to `as_of` (1 for the previous day)."""
    return datediff(lit(as_of), "event_date")


def count_by_window(column: str, windows: Sequence[int]) -> Column:
    """Build an aggregate counting non-null `column` values whose `age` is within each window."""
    counts = (
        f"count(CASE WHEN age <= {days_back} THEN {column} END)"
        for days_back in windows
    )
    return expr(f"array({', '.join(counts)})")
