"""Queries for usage measures, analyst reports and ad hoc SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyspan.operators import legacy_reports, measures, requests
from tallyspan.plans import results, views
from tallyspan.queries.inputs import AS_OF, usage_events
from tallyspan.sources.tables import read_table
from tallyspan.storage.warehouse import Warehouse

# Example ad hoc query: the share of each account's yearly users active in the last 30 days.
ACCOUNT_ENGAGEMENT = """
WITH audience AS (
    SELECT client, account_id,
        sum(if(days_back = 30, n_users, 0)) AS monthly_users,
        sum(if(days_back = 365, n_users, 0)) AS yearly_users
    FROM unique_users
    GROUP BY client, account_id
), traffic AS (
    SELECT client, account_id, count(*) AS n_events, max(event_date) AS last_active
    FROM analytics
    GROUP BY client, account_id
)
SELECT audience.*, n_events, last_active, try_divide(monthly_users, yearly_users) AS active_share
FROM audience JOIN traffic
    ON audience.client = traffic.client AND audience.account_id <=> traffic.account_id
"""


def activities_per_user(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count distinct activities per account, user and module in each window."""
    return measures.compute_measure(
        usage_events(spark, tables_dir), measures.ACTIVITIES, as_of
    )


def modules_per_user(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count distinct modules per account and user in each window."""
    return measures.compute_measure(
        usage_events(spark, tables_dir), measures.MODULES, as_of
    )


def unique_users(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count distinct users per account in each window."""
    return measures.compute_measure(
        usage_events(spark, tables_dir), measures.UNIQUES, as_of
    )


def activities_as_written(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the legacy activities report, listing each activity within exclusive date bounds."""
    return legacy_reports.activity_list(usage_events(spark, tables_dir), as_of)


def modules_as_written(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the legacy modules report, using exclusive date bounds."""
    return legacy_reports.module_counts(usage_events(spark, tables_dir), as_of)


def unique_users_as_written(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the legacy users report, listing each active user within exclusive date bounds."""
    return legacy_reports.user_list(usage_events(spark, tables_dir), as_of)


def measures_since(
    spark: SparkSession, tables_dir: str, start_date: date = date(2024, 10, 1)
) -> DataFrame:
    """Compute all measures for events on or after `start_date`."""
    return measures.compute_measures_since(usage_events(spark, tables_dir), start_date)


def answer_stat_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute usage statistics for each requested account, run date and lookback window."""
    stat_requests = read_table(spark, tables_dir, "stat_requests")
    return requests.compute_request_stats(
        stat_requests, usage_events(spark, tables_dir)
    )


def account_window_report(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Pivot the published measures into one row per account, with windows as columns."""
    _publish_and_register_views(spark, tables_dir, as_of)
    return views.build_account_report(spark)


def analyst_adhoc_sql(
    spark: SparkSession,
    tables_dir: str,
    sql: str = ACCOUNT_ENGAGEMENT,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run ad hoc `sql` against the views of the rolling year's events and measures."""
    _publish_and_register_views(spark, tables_dir, as_of)
    return spark.sql(sql)


def _publish_and_register_views(
    spark: SparkSession, tables_dir: str, as_of: date
) -> None:
    warehouse = Warehouse.fresh(spark)
    events = usage_events(spark, tables_dir)
    results.publish_measures(warehouse, events, as_of)
    views.register_views(warehouse, events, as_of)
