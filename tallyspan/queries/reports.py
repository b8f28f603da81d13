"""Data quality, trend, breakdown and user journey reports computed directly from typed events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyspan.functions.lookback import YEAR_DAYS, days_before
from tallyspan.operators import (
    account_groups,
    baskets,
    breakdowns,
    centrality,
    funnels,
    journeys,
    local_time,
    quality,
    rankings,
    trends,
)
from tallyspan.plans.incremental import get_run_cutoff
from tallyspan.queries.inputs import AS_OF, usage_events
from tallyspan.sources.tables import read_table, repartition_if_small


def event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report missing fields, duplicates, clock skew and late arrivals per client and day."""
    return quality.compute_event_quality(usage_events(spark, tables_dir))


def window_coverage(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each client's local run date and lookback windows, flagging windows with no data."""
    tenants = read_table(spark, tables_dir, "tenants")
    return local_time.compute_window_coverage(
        usage_events(spark, tables_dir), tenants, get_run_cutoff(as_of)
    )


def local_hour_profile(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate each client's user activity by local weekday and hour."""
    tenants = read_table(spark, tables_dir, "tenants")
    return local_time.compute_hourly_profile(
        usage_events(spark, tables_dir), tenants, as_of
    )


def rolling_unique_users(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count daily, weekly and monthly active users per account and run date over the last year."""
    first_run = days_before(as_of, YEAR_DAYS - 1)
    return trends.count_rolling_users(usage_events(spark, tables_dir), first_run, as_of)


def period_over_period(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count retained, gained and lost users per account and window versus the previous period."""
    return trends.compute_period_over_period(usage_events(spark, tables_dir), as_of)


def cohort_retention(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users."""
    return trends.compute_cohort_retention(usage_events(spark, tables_dir), as_of)


def user_activity_streaks(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each user's active days, recency and consecutive-day streaks."""
    return trends.compute_activity_streaks(usage_events(spark, tables_dir), as_of)


def account_usage_anomalies(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect spikes and drops in each account's daily active users relative to prior weeks."""
    return trends.detect_usage_anomalies(usage_events(spark, tables_dir), as_of)


def usage_rollup(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up distinct user and activity counts from account and module level to client level."""
    return breakdowns.roll_up_usage(usage_events(spark, tables_dir), as_of)


def module_adoption(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each module's adoption rate among active users, per account and per client."""
    return breakdowns.module_adoption(usage_events(spark, tables_dir), as_of)


def abandoned_modules(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find modules that an account used in the last year but not in the last 30 days."""
    return breakdowns.find_abandoned_modules(usage_events(spark, tables_dir), as_of)


def module_count_distribution(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count users by the number of modules they use, per client and window."""
    return breakdowns.compute_module_count_distribution(
        usage_events(spark, tables_dir), as_of
    )


def unique_users_by_device(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count distinct users and accounts per device and window."""
    events = repartition_if_small(usage_events(spark, tables_dir))
    return breakdowns.count_users_by_property(events, "device", as_of)


def top_activities(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top ten activities by user count for each module and window."""
    return rankings.rank_top_activities(usage_events(spark, tables_dir), as_of)


def top_users_per_account(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's top five users by breadth of usage in the last 30 days."""
    return rankings.rank_top_users(usage_events(spark, tables_dir), as_of)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each user's events and summarize the modules and activities per session."""
    return journeys.sessionize(usage_events(spark, tables_dir))


def module_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate user transitions between modules."""
    return journeys.module_transitions(usage_events(spark, tables_dir))


def activity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each activity's centrality in its client's user journeys."""
    return centrality.activity_rank(usage_events(spark, tables_dir))


def activity_funnel(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count users at each step of the open -> edit -> save funnel, per module and window."""
    return funnels.compute_activity_funnel(
        usage_events(spark, tables_dir), as_of, ("open", "edit", "save")
    )


def module_affinity(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find pairs of modules used by the same users."""
    return baskets.module_affinity(usage_events(spark, tables_dir), as_of)


def frequent_module_sets(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find frequent itemsets of two to four modules used by at least 10% of a client's users."""
    return baskets.frequent_module_sets(usage_events(spark, tables_dir), as_of)


def linked_accounts(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group accounts linked by shared users and count each group's distinct users."""
    return account_groups.linked_accounts(usage_events(spark, tables_dir), as_of)
