"""Batch evaluation of analyst requests, each with its own account, run date and lookback.

Joining requests directly to events would duplicate a large account's events for every request.
Instead, each value is counted on its last-seen date before the run date: the only date `d` with
`d < as_of <= next_date`. Events are pre-aggregated to counts per account and date pair, so the
work per account is bounded by the date range rather than the event volume. The join to run dates
is salted by event date to distribute large accounts across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lead, lit, when

from tallyspan.joins import join_null_safe, join_salted, prefilter_by_keys
from tallyspan.storage.scratch import checkpoint_to_scratch

_ACCOUNT_KEY = ("client", "account_id")
_REQUEST_KEY = (*_ACCOUNT_KEY, "as_of", "days_back")
_DISTINCT_COUNT_COLUMNS = {
    "n_users": "user_id",
    "n_modules": "module",
    "n_activities": "activity",
}


def compute_request_stats(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Count distinct users, modules and activities per request. Invalid requests get nulls."""
    is_valid = col("as_of").isNotNull() & (coalesce("days_back", lit(0)) >= 1)
    request_keys = requests.filter(is_valid).select(*_REQUEST_KEY).distinct()
    run_dates = request_keys.groupBy(*_ACCOUNT_KEY, "as_of").agg(
        F.max("days_back").alias("days_back")
    )
    date_pair_counts = checkpoint_to_scratch(
        _count_values_by_date_pair(
            prefilter_by_keys(events, request_keys, _ACCOUNT_KEY)
        )
    )

    is_in_window = datediff("as_of", "event_date").between(1, col("days_back"))
    is_last_before_run = col("next_date").isNull() | (col("next_date") >= col("as_of"))
    last_seen_counts = (
        join_salted(date_pair_counts, run_dates, _ACCOUNT_KEY, spread_by="event_date")
        .filter(is_in_window & is_last_before_run)
        .groupBy(*_ACCOUNT_KEY, "as_of", "event_date")
        .agg(*_sum_count_columns())
    )
    request_counts = (
        join_null_safe(
            last_seen_counts, request_keys, (*_ACCOUNT_KEY, "as_of"), "inner"
        )
        .filter(is_in_window)
        .groupBy(*_REQUEST_KEY)
        .agg(*_sum_count_columns())
    )
    return join_null_safe(requests, request_counts, _REQUEST_KEY, "left").select(
        "request_id",
        is_valid.alias("valid"),
        *(
            when(is_valid, coalesce(name, lit(0))).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )


def _count_values_by_date_pair(events: DataFrame) -> DataFrame:
    """Count each account's distinct values seen on `event_date` and next seen on `next_date`."""
    day_keys = (*_ACCOUNT_KEY, "event_date")
    columns = list(_DISTINCT_COUNT_COLUMNS.values())
    daily_values = events.groupingSets(
        [[*day_keys, column] for column in columns], *day_keys, *columns
    ).count()
    value_window = Window.partitionBy(*_ACCOUNT_KEY, *columns).orderBy("event_date")
    return (
        daily_values.withColumn("next_date", lead("event_date").over(value_window))
        .groupBy(*day_keys, "next_date")
        .agg(
            *(
                count(column).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            )
        )
    )


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS]
