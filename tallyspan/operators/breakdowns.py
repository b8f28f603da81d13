"""Usage measures broken down by aggregation level, module and device."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, lit, when

from tallyspan.functions.json_values import parse_object_tokens, token_to_text
from tallyspan.functions.lookback import (
    DEFAULT_WINDOWS,
    YEAR_DAYS,
    Windows,
    validate_windows,
)
from tallyspan.joins import join_lookup
from tallyspan.operators.measures import MODULES, compute_measure
from tallyspan.operators.windows import (
    filter_to_lookback,
    min_age_per_key,
    explode_windows,
    tally,
    count_distinct_by_window,
)
from tallyspan.schemas import USAGE_KEY
from tallyspan.storage.scratch import checkpoint_to_scratch

LEVELS = {
    "client": (),
    "account": ("account_id",),
    "module": ("module",),
    "account_module": ("account_id", "module"),
}
_LEVEL_KEY = ("client", "level", "account_id", "module")


def roll_up_usage(
    events: DataFrame, as_of: date, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Count distinct users and activities at each aggregation level in `LEVELS`.

    The `level` column distinguishes rolled-up keys from keys that are null in the data.
    """
    windows = validate_windows(windows)
    count_columns = {"n_users": "user_id", "n_activities": "activity"}
    finest_grain = ("client", "account_id", "module")
    base_ages = (
        filter_to_lookback(events, as_of, windows[-1])
        .groupingSets(
            [[*finest_grain, column] for column in count_columns.values()], *USAGE_KEY
        )
        .agg(F.min("age").alias("age"))
    )
    ages = min_age_per_key(
        _explode_levels(base_ages), (*_LEVEL_KEY, *count_columns.values())
    )
    return explode_windows(
        tally(ages, _LEVEL_KEY, count_columns, windows), windows, *count_columns
    ).select("client", "days_back", "level", "account_id", "module", *count_columns)


def module_adoption(
    events: DataFrame, as_of: date, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the share of active users who use each module, per account and client-wide."""
    windows = validate_windows(windows)
    recent_events = filter_to_lookback(
        events.dropna(subset="user_id"), as_of, windows[-1]
    )
    usage = checkpoint_to_scratch(
        min_age_per_key(recent_events, ("client", "account_id", "module", "user_id"))
    )

    def count_users(name: str, *keys: str) -> DataFrame:
        return tally(
            min_age_per_key(usage, (*keys, "user_id")), keys, {name: "user_id"}, windows
        )

    denominators = {
        "account_users": ("client", "account_id"),
        "module_users": ("client", "module"),
        "client_users": ("client",),
    }
    counts = count_users("n_users", "client", "account_id", "module")
    for name, keys in denominators.items():
        counts = join_lookup(
            counts, checkpoint_to_scratch(count_users(name, *keys).drop("age")), keys
        )
    module_counts = explode_windows(counts, windows, "n_users", *denominators).dropna(
        subset="module"
    )
    return module_counts.select(
        "client",
        "days_back",
        "account_id",
        "module",
        "n_users",
        "account_users",
        (col("n_users") / col("account_users")).alias("adoption"),
        (col("module_users") / col("client_users")).alias("client_adoption"),
    )


def find_abandoned_modules(
    events: DataFrame, as_of: date, recent_days: int = 30
) -> DataFrame:
    """Find modules that an account used in the rolling year but not in the last `recent_days`."""
    account_key = ("client", "account_id")
    year_events = filter_to_lookback(
        events.dropna(subset="account_id"), as_of, YEAR_DAYS
    )
    modules = (
        min_age_per_key(year_events, (*account_key, "module", "user_id"))
        .groupBy(*account_key, "module")
        .agg(F.min("age").alias("days_idle"), count("user_id").alias("n_users"))
        .withColumn(
            "account_idle", F.min("days_idle").over(Window.partitionBy(*account_key))
        )
    )
    return modules.filter(
        col("module").isNotNull() & (col("days_idle") > recent_days)
    ).select(
        *account_key,
        "module",
        date_sub(lit(as_of), col("days_idle")).alias("last_used"),
        "days_idle",
        "n_users",
        (col("account_idle") <= recent_days).alias("account_active"),
    )


def compute_module_count_distribution(
    events: DataFrame, as_of: date, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Count account members by number of modules used, with shares and cumulative shares."""
    histogram = (
        compute_measure(events.dropna(subset="user_id"), MODULES, as_of, windows)
        .groupBy("client", "days_back", "n_modules")
        .agg(count("*").alias("n_members"))
    )
    window = Window.partitionBy("client", "days_back")
    total_members = F.sum("n_members").over(window)
    running_total = F.sum("n_members").over(window.orderBy("n_modules"))
    return histogram.withColumns(
        {
            "share": col("n_members") / total_members,
            "cumulative_share": running_total / total_members,
        }
    )


def count_users_by_property(
    events: DataFrame, field: str, as_of: date, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Count distinct users and accounts by a top-level string field of `props`.

    Missing and non-string values are grouped under null.
    """
    windows = validate_windows(windows)
    count_columns = {"n_users": "user_id", "n_accounts": "account_id"}
    parsed_events = (
        filter_to_lookback(events, as_of, windows[-1])
        .withColumn("token", parse_object_tokens(col("props"), [field])[field])
        .withColumn("value", token_to_text(col("token")))
    )
    counts = count_distinct_by_window(
        parsed_events, ("client", "value"), count_columns, windows
    )
    return explode_windows(counts, windows, *count_columns).select(
        "client", "days_back", col("value").alias(field), *count_columns
    )


def _explode_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one row per aggregation level, setting rolled-up keys to null."""

    def null_if_rolled_up(key: str) -> Column:
        levels = [level for level, keys in LEVELS.items() if key in keys]
        return when(col("level").isin(levels), col(key))

    exploded = df.withColumn("level", explode(lit(list(LEVELS))))
    return exploded.withColumns(
        {key: null_if_rolled_up(key) for key in ("account_id", "module")}
    )
