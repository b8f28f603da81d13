"""Approximate queries backed by sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyspan.functions.lookback import YEAR_DAYS, days_before
from tallyspan.operators import sketches
from tallyspan.plans import summaries
from tallyspan.queries.inputs import AS_OF, usage_events
from tallyspan.storage.warehouse import Warehouse


def approx_unique_users(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate distinct users per account and window from saved daily sketches."""
    events = usage_events(spark, tables_dir)
    sketch_table = summaries.summarise_account_days(Warehouse.fresh(spark), events)
    return sketches.unique_users(sketch_table.read(), as_of)


def approx_rolling_module_users(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate 30-day and 365-day distinct users per module for each run date over a year."""
    first_run = days_before(as_of, YEAR_DAYS - 1)
    return sketches.estimate_rolling_module_users(
        usage_events(spark, tables_dir), first_run, as_of
    )


def approx_returning_users(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate month-over-month returning users per module from saved monthly sketches."""
    events = usage_events(spark, tables_dir).filter(col("event_date") < as_of)
    sketch_table = summaries.summarise_module_months(Warehouse.fresh(spark), events)
    return sketches.estimate_returning_users(sketch_table.read())


def approx_frequent_activities(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the activities with at least 0.5% of each client's events, counted to within 0.1%."""
    return sketches.estimate_frequent_activities(usage_events(spark, tables_dir), as_of)


def approx_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate event arrival delay quantiles per client and month."""
    return sketches.estimate_arrival_delays(usage_events(spark, tables_dir))
