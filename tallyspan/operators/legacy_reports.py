"""Legacy versions of the three reports, kept for backward compatibility.

Both date bounds are exclusive, so an n-day window covers n - 1 days and the one-day window is
empty. The activities and users reports also group by the counted column, so they list each value
with a count of 1 (0 for null). New code should use `tallyspan.operators.measures`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyspan.functions.lookback import DEFAULT_WINDOWS, Windows, validate_windows
from tallyspan.operators.windows import (
    filter_to_lookback,
    min_age_per_key,
    explode_windows,
    tally,
)
from tallyspan.schemas import USAGE_KEY

_USER_KEY = ("client", "account_id", "user_id")


def activity_list(
    events: DataFrame, as_of: date, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """List each user's distinct activities per module, omitting the module column."""
    windows = validate_windows(windows)
    exploded = explode_windows(
        _compute_exclusive_ages(events, USAGE_KEY, as_of, windows), windows
    )
    return exploded.withColumn("n_activities", _not_null_indicator("activity")).select(
        "client", "days_back", "n_activities", "user_id", "account_id", "activity"
    )


def module_counts(
    events: DataFrame, as_of: date, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Count distinct modules per account and user."""
    windows = validate_windows(windows)
    ages = _compute_exclusive_ages(events, (*_USER_KEY, "module"), as_of, windows)
    counts = tally(ages, _USER_KEY, {"n_modules": "module"}, windows)
    return explode_windows(counts, windows, "n_modules").select(
        "client", "days_back", "n_modules", "user_id", "account_id"
    )


def user_list(
    events: DataFrame, as_of: date, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """List each account's active users. Sum `n_users` to get its distinct user count."""
    windows = validate_windows(windows)
    exploded = explode_windows(
        _compute_exclusive_ages(events, _USER_KEY, as_of, windows), windows
    )
    return exploded.select(
        "client",
        "days_back",
        _not_null_indicator("user_id").alias("n_users"),
        "user_id",
        "account_id",
    )


def _compute_exclusive_ages(
    events: DataFrame, keys: Sequence[str], as_of: date, windows: Sequence[int]
) -> DataFrame:
    """Return each key's minimum age plus one, which excludes the oldest day of every window."""
    ages = min_age_per_key(filter_to_lookback(events, as_of, windows[-1] - 1), keys)
    return ages.withColumn("age", col("age") + 1)


def _not_null_indicator(column: str) -> Column:
    return col(column).isNotNull().cast("long")
