"""Temporary views for ad hoc SQL, and the account report built on them.

analytics            events; `date` (string) and `to_date` are legacy aliases of `event_date`,
                     and `fields` exposes the extra JSON fields: `fields:device::string`
usage_results        all published measures in long format
activities_per_user  one view per measure
modules_per_user
unique_users
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_parse_json

from tallyspan.functions.lookback import (
    DEFAULT_WINDOWS,
    YEAR_DAYS,
    Windows,
    validate_windows,
    in_window,
)
from tallyspan.operators.measures import ACTIVITIES, MODULES, UNIQUES, select_measure
from tallyspan.plans.results import read_published_results
from tallyspan.storage.warehouse import Warehouse

MEASURE_VIEWS = {
    "activities_per_user": ACTIVITIES,
    "modules_per_user": MODULES,
    "unique_users": UNIQUES,
}

_ACCOUNT_REPORT_SQL = """
WITH figures AS (
    SELECT client, account_id, days_back, n_users, 0 AS n_modules, 0 AS n_activities
    FROM unique_users
    UNION ALL
    SELECT client, account_id, days_back, 0, n_modules, 0
    FROM modules_per_user WHERE days_back = {mean_days} AND user_id IS NOT NULL
    UNION ALL
    SELECT client, account_id, days_back, 0, 0, n_activities
    FROM activities_per_user WHERE days_back = {mean_days} AND user_id IS NOT NULL
)
SELECT client, account_id, {users_by_window},
    try_divide(sum(n_modules), users_{mean_days}) AS mean_modules_{mean_days},
    try_divide(sum(n_activities), users_{mean_days}) AS mean_activities_{mean_days}
FROM figures
GROUP BY client, account_id
"""


def register_events(events: DataFrame) -> None:
    """Register `events`, with JSON text in `further_fields` or `props`, as the `analytics` view."""
    legacy_aliases = {
        "date": col("event_date").cast("string"),
        "to_date": col("event_date"),
    }
    fields = try_parse_json("props" if "props" in events.columns else "further_fields")
    events.withColumns({**legacy_aliases, "fields": fields}).createOrReplaceTempView(
        "analytics"
    )


def register_views(warehouse: Warehouse, events: DataFrame, as_of: date) -> None:
    """Register the rolling year of `events` and the results published for `as_of` as views."""
    register_events(events.filter(in_window(as_of, YEAR_DAYS)))
    results = read_published_results(warehouse, as_of)
    results.createOrReplaceTempView("usage_results")
    for view, measure in MEASURE_VIEWS.items():
        select_measure(results, measure).createOrReplaceTempView(view)


def build_account_report(
    spark: SparkSession, windows: Windows = DEFAULT_WINDOWS, mean_days: int = 30
) -> DataFrame:
    """Return one row per account from the measure views, with a user count column per window and
    the mean number of modules and activities per non-null user over the last `mean_days` days.
    """
    windows = validate_windows(windows)
    if mean_days not in windows:
        raise ValueError(f"{mean_days} days is none of the windows {list(windows)}")
    users_by_window = ", ".join(
        f"sum(if(days_back = {n:d}, n_users, 0)) AS users_{n:d}" for n in windows
    )
    return spark.sql(
        _ACCOUNT_REPORT_SQL.format(users_by_window=users_by_window, mean_days=mean_days)
    )
