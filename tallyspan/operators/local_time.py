"""Per-client time zone handling. Clients without a valid IANA time zone fall back to UTC."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    date_sub,
    hour,
    lit,
    split,
    weekday,
    when,
)

from tallyspan.functions.lookback import (
    DEFAULT_WINDOWS,
    YEAR_DAYS,
    Windows,
    validate_windows,
    in_window,
)
from tallyspan.functions.times import utc_literal
from tallyspan.joins import join_lookup
from tallyspan.operators.windows import with_window_ranges

FALLBACK_ZONE = "UTC"

# IANA names that Spark accepts although the JVM does not list them.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def get_valid_zones(tenants: DataFrame) -> DataFrame:
    """Return `client` and `zone` for tenants whose `tz` is a valid IANA name."""
    supported_zones = split(
        lit(",".join(_get_supported_zones(tenants.sparkSession))), ","
    )
    valid_tenants = tenants.filter(array_contains(supported_zones, col("tz")))
    return valid_tenants.select("client", col("tz").alias("zone"))


def with_zone(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add a `zone` column with each client's time zone, defaulting to UTC."""
    joined = join_lookup(df, get_valid_zones(tenants), ["client"], "left")
    return joined.fillna({"zone": FALLBACK_ZONE})


def to_local_time(utc_time: Column) -> Column:
    """Convert a UTC timestamp to local time in the row's `zone`."""
    return convert_timezone(lit("UTC"), col("zone"), utc_time)


def local_run_date(run_at: datetime) -> Column:
    """Return the local date of `run_at` in the row's `zone`."""
    return to_local_time(utc_literal(run_at)).cast("date")


def with_local_date(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add `zone` and `local_date`, falling back to `event_date` when `ts` is null."""
    local_date = coalesce(to_local_time(col("ts")).cast("date"), "event_date")
    return with_zone(events, tenants).withColumn("local_date", local_date)


def clients_without_zone(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return the clients in `df` that fall back to UTC, with their `tz` and the `reason`."""
    client_zones = (
        df.select("client").distinct().join(get_valid_zones(tenants), "client", "left")
    )
    fallback_clients = client_zones.filter(col("zone").isNull()).join(
        tenants.withColumn("registered", lit(True)), "client", "left"
    )
    reason = (
        when(col("registered").isNull(), "not registered")
        .when(col("tz").isNull(), "no zone")
        .otherwise("unknown zone")
    )
    return fallback_clients.select("client", "tz", reason.alias("reason"))


def compute_window_coverage(
    events: DataFrame,
    tenants: DataFrame,
    run_at: datetime,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Count days with events per client and window, relative to the client's local run date."""
    local_events = with_local_date(events.select("client", "event_date", "ts"), tenants)
    active_days = local_events.select("client", "zone", "local_date").distinct()
    registered_clients = with_zone(tenants.select("client"), tenants)
    run_dates = active_days.unionByName(
        registered_clients, allowMissingColumns=True
    ).withColumn("as_of", local_run_date(run_at))
    is_in_window = col("local_date").between(col("from_date"), date_sub("as_of", 1))
    return (
        with_window_ranges(run_dates, validate_windows(windows))
        .groupBy("client", "days_back", "zone", "as_of", "from_date")
        .agg(count_if(is_in_window).alias("n_days"))
        .withColumn("is_empty", col("n_days") == 0)
    )


def compute_hourly_profile(
    events: DataFrame, tenants: DataFrame, as_of: date
) -> DataFrame:
    """Count users and user-days in the rolling year by local weekday (1 is Monday) and hour."""
    valid_events = (
        events.filter(in_window(as_of, YEAR_DAYS))
        .select("client", "user_id", "ts")
        .dropna()
    )
    user_hours = (
        with_zone(valid_events, tenants)
        .withColumn("local_ts", to_local_time(col("ts")))
        .select(
            "client",
            "user_id",
            col("local_ts").cast("date").alias("local_date"),
            hour("local_ts").alias("local_hour"),
        )
        .distinct()
    )
    hour_keys = ("client", "local_weekday", "local_hour")
    return (
        user_hours.withColumn("local_weekday", weekday("local_date") + 1)
        .groupBy(*hour_keys, "user_id")
        .agg(count("*").alias("n_days"))
        .groupBy(*hour_keys)
        .agg(count("*").alias("n_users"), F.sum("n_days").alias("n_user_days"))
    )


def _get_supported_zones(spark: SparkSession) -> list[str]:
    """Return the IANA time zone names supported by the JVM, which performs the conversion."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return sorted(
        {
            *_UNLISTED_ZONES,
            *(name for name in zone_ids if not name.startswith("SystemV/")),
        }
    )
