"""Usage trends over time. Sorts operate on each key's distinct dates, never on raw events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from tallyspan.functions.lookback import (
    DEFAULT_WINDOWS,
    YEAR_DAYS,
    Windows,
    validate_windows,
    in_date_range,
    days_before,
    in_window,
)
from tallyspan.operators.windows import filter_to_lookback

_ACCOUNT_KEY = ("client", "account_id")
_USER_KEY = ("client", "user_id")


def count_daily_account_users(events: DataFrame) -> DataFrame:
    """Count distinct users per account and day, excluding rows with a null account or user."""
    user_days = (
        events.select(*_ACCOUNT_KEY, "event_date", "user_id").dropna().distinct()
    )
    return user_days.groupBy(*_ACCOUNT_KEY, "event_date").agg(
        count("*").alias("n_users")
    )


def count_rolling_users(
    events: DataFrame, first_run: date, last_run: date, windows: Windows = (1, 7, 30)
) -> DataFrame:
    """Compute each account's distinct users per window and its stickiness for every run date.

    Each active day counts a user from the next day until it exits the window or is superseded by
    a later active day. A cumulative sum of these +1/-1 deltas covers all run dates in one pass.
    """
    windows = validate_windows(windows)
    count_columns = [f"users_{days_back}" for days_back in windows]
    events_in_range = events.filter(
        in_date_range(days_before(first_run, windows[-1]), last_run)
    )
    deltas = _compute_user_count_deltas(events_in_range, windows)

    account_window = Window.partitionBy(*_ACCOUNT_KEY).orderBy("day")
    running_totals = deltas.select(
        *_ACCOUNT_KEY,
        greatest("day", lit(first_run)).alias("from_run"),
        least(date_sub(lead("day").over(account_window), 1), lit(last_run)).alias(
            "to_run"
        ),
        *(
            F.sum(name).over(account_window).alias(name)
            for name in (*count_columns, "anyone")
        ),
    )
    intervals = running_totals.filter(
        (col("anyone") > 0) & (col("from_run") <= col("to_run"))
    )
    return intervals.select(
        *_ACCOUNT_KEY,
        explode(sequence("from_run", "to_run")).alias("as_of"),
        *count_columns,
        try_divide(count_columns[0], count_columns[-1]).alias("stickiness"),
    )


def _compute_user_count_deltas(events: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Compute the daily net change in each window's user count. `anyone` includes null users."""
    user_window = Window.partitionBy(*_ACCOUNT_KEY, "user_id").orderBy("event_date")
    gap_days = datediff(lead("event_date").over(user_window), "event_date")
    user_days = (
        events.select(*_ACCOUNT_KEY, "user_id", "event_date")
        .distinct()
        .withColumn("wait", least(gap_days, lit(windows[-1])))
    )
    durations = {days_back: least("wait", lit(days_back)) for days_back in windows}
    offset = col("offset")

    def compute_delta(duration: Column) -> Column:
        return when(offset == 0, 1).when(offset == duration, -1).otherwise(0)

    has_user_id = col("user_id").isNotNull().cast("int")
    return (
        user_days.withColumn(
            "offset", explode(array_distinct(array(lit(0), *durations.values())))
        )
        .groupBy(*_ACCOUNT_KEY, date_add("event_date", offset + 1).alias("day"))
        .agg(
            *(
                F.sum(compute_delta(duration) * has_user_id).alias(f"users_{n}")
                for n, duration in durations.items()
            ),
            F.sum(compute_delta(col("wait"))).alias("anyone"),
        )
    )


def compute_period_over_period(
    events: DataFrame, as_of: date, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Count retained, gained and lost users per account and window versus the previous period."""
    windows = validate_windows(windows)
    age, days_back = col("age"), col("days_back")
    in_previous_periods = array(*(bool_or(age.between(n + 1, 2 * n)) for n in windows))
    users = (
        filter_to_lookback(events.dropna(subset="user_id"), as_of, 2 * windows[-1])
        .groupBy(*_ACCOUNT_KEY, "user_id")
        .agg(F.min("age").alias("age"), in_previous_periods.alias("in_previous"))
    )
    in_current = age <= days_back
    in_previous = col("in_previous")[col("slot")]
    return (
        users.select("*", posexplode(lit(list(windows))).alias("slot", "days_back"))
        .filter(in_current | in_previous)
        .groupBy("client", "days_back", "account_id")
        .agg(
            count_if(in_current).alias("n_current"),
            count_if(in_previous).alias("n_previous"),
            count_if(in_current & in_previous).alias("n_retained"),
            count_if(~in_previous).alias("n_gained"),
            count_if(~in_current).alias("n_lost"),
        )
        .withColumn(
            "growth", try_divide(col("n_current") - col("n_previous"), "n_previous")
        )
    )


def compute_cohort_retention(events: DataFrame, as_of: date) -> DataFrame:
    """Compute weekly active users and retention rate per cohort, defined by first-seen week."""
    user_weeks = (
        events.filter(col("event_date") < as_of)
        .select(*_USER_KEY, trunc("event_date", "week").alias("week"))
        .dropna()
        .distinct()
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_window = Window.partitionBy("client", "cohort_week")
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*_USER_KEY))
        )
        .groupBy("client", "cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("n_users"))
        .withColumn("cohort_size", F.max("n_users").over(cohort_window))
        .withColumn("retention", col("n_users") / col("cohort_size"))
    )


def compute_activity_streaks(events: DataFrame, as_of: date) -> DataFrame:
    """Compute each user's active days, longest streak and current streak in the rolling year."""
    user_days = (
        events.filter(in_window(as_of, YEAR_DAYS))
        .select(*_USER_KEY, "event_date")
        .dropna()
    )
    day_rank = row_number().over(Window.partitionBy(*_USER_KEY).orderBy("event_date"))
    streaks = (
        user_days.distinct()
        .withColumn("streak", date_sub("event_date", day_rank))
        .groupBy(*_USER_KEY, "streak")
        .agg(
            count("*").cast("int").alias("length"),
            F.min("event_date").alias("start"),
            datediff(lit(as_of), F.max("event_date")).alias("days_idle"),
        )
    )
    length = col("length")
    return streaks.groupBy(*_USER_KEY).agg(
        F.sum(length).cast("int").alias("n_days"),
        F.min("days_idle").alias("days_idle"),
        F.max(length).alias("longest_streak"),
        min_by("start", struct(-length, "start")).alias("streak_start"),
        F.max(when(col("days_idle") == 1, length).otherwise(0)).alias("current_streak"),
    )


def detect_usage_anomalies(
    events: DataFrame, as_of: date, n_weeks: int = 8, n_deviations: int = 3
) -> DataFrame:
    """Detect spikes and drops in each account's daily user count before `as_of`.

    A day is flagged if it differs from the mean of the same weekday over the previous `n_weeks`
    by more than `n_deviations` standard deviations plus one user. The comparison uses integer
    arithmetic, so a day exactly on the threshold is never flagged.
    """
    daily_counts = count_daily_account_users(
        events.filter(col("event_date") < as_of)
    ).withColumn(
        "first_tested",
        date_add(
            F.min("event_date").over(Window.partitionBy(*_ACCOUNT_KEY)), 7 * n_weeks
        ),
    )
    weeks_later = col("weeks_later")
    user_count = col("n_users")
    baseline_count = (
        when(weeks_later > 0, user_count).otherwise(0).cast("decimal(12,0)")
    )
    daily_stats = (
        daily_counts.withColumn("weeks_later", explode(sequence(lit(0), lit(n_weeks))))
        .withColumn("event_date", date_add("event_date", 7 * weeks_later))
        .filter(in_date_range(col("first_tested"), as_of))
        .groupBy(*_ACCOUNT_KEY, "event_date")
        .agg(
            F.sum(when(weeks_later == 0, user_count).otherwise(0)).alias("n_users"),
            F.sum(baseline_count).cast("decimal(14,0)").alias("total"),
            F.sum(baseline_count * baseline_count)
            .cast("decimal(28,0)")
            .alias("squares"),
        )
    )
    scaled_diff = n_weeks * user_count - col("total")
    scaled_variance = n_weeks * col("squares") - col("total") * col("total")
    excess = (F.abs(scaled_diff) - n_weeks).cast("decimal(16,0)")
    return daily_stats.filter(
        (excess > 0) & (excess * excess > n_deviations**2 * scaled_variance)
    ).select(
        *_ACCOUNT_KEY,
        "event_date",
        "n_users",
        (col("total").cast("double") / n_weeks).alias("baseline"),
        (sqrt(scaled_variance) / n_weeks).alias("deviation"),
        when(scaled_diff > 0, "spike").otherwise("drop").alias("direction"),
    )
