"""Top-N rankings. Spark applies the rank limit within each task before the shuffle."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count_distinct, desc, row_number, struct, when

from tallyspan.functions.lookback import (
    DEFAULT_WINDOWS,
    Windows,
    validate_windows,
    in_window,
)
from tallyspan.operators.windows import (
    filter_to_lookback,
    min_age_per_key,
    explode_windows,
    tally,
)


def rank_top_activities(
    events: DataFrame, as_of: date, windows: Windows = DEFAULT_WINDOWS, top_n: int = 10
) -> DataFrame:
    """Return the top activities by distinct users per module and window, breaking ties by name."""
    windows = validate_windows(windows)
    keys = ("client", "module", "activity")
    valid_events = filter_to_lookback(
        events.dropna(subset=["user_id", "module", "activity"]), as_of, windows[-1]
    )
    counts = tally(
        min_age_per_key(valid_events, (*keys, "user_id")),
        keys,
        {"n_users": "user_id"},
        windows,
    )
    rank_window = Window.partitionBy("client", "days_back", "module").orderBy(
        desc("n_users"), "activity"
    )
    return _top_n_per_group(
        explode_windows(counts, windows, "n_users"), rank_window, top_n
    ).select("client", "days_back", "module", "place", "activity", "n_users")


def rank_top_users(
    events: DataFrame, as_of: date, days_back: int = 30, top_n: int = 5
) -> DataFrame:
    """Return each account's top users by distinct modules, then distinct module-activity pairs."""
    module_activity = when(col("activity").isNotNull(), struct("module", "activity"))
    user_stats = (
        events.filter(in_window(as_of, days_back))
        .dropna(subset=["account_id", "user_id"])
        .groupBy("client", "account_id", "user_id")
        .agg(
            count_distinct("module").alias("n_modules"),
            count_distinct(module_activity).alias("n_activities"),
            count_distinct("event_date").alias("n_days"),
        )
    )
    rank_window = Window.partitionBy("client", "account_id").orderBy(
        desc("n_modules"), desc("n_activities"), "user_id"
    )
    return _top_n_per_group(user_stats, rank_window, top_n).select(
        "client",
        "account_id",
        "place",
        "user_id",
        "n_modules",
        "n_activities",
        "n_days",
    )


def _top_n_per_group(df: DataFrame, rank_window: WindowSpec, top_n: int) -> DataFrame:
    """Return the first `top_n` rows per window partition, with a 1-based rank in `place`."""
    return df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
