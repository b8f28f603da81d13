"""Approximate aggregations using mergeable sketches, bounded in size regardless of event volume."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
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
from tallyspan.functions.times import millis_between
from tallyspan.operators.windows import filter_to_lookback

# Base-2 logarithms of the sketch sizes; the standard errors are about 1.1% and 0.8%.
HLL_PRECISION = 13
THETA_PRECISION = 14

DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def build_daily_user_sketches(events: DataFrame, key: str) -> DataFrame:
    """Build a HyperLogLog `sketch` of users per client, `key` value and day."""
    return events.groupBy("client", key, "event_date").agg(
        hll_sketch_agg("user_id", HLL_PRECISION).alias("sketch")
    )


def unique_users(
    account_sketches: DataFrame, as_of: date, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Estimate distinct users per account and window from daily account sketches.

    Each day is merged once, into the shortest window containing it. Longer windows reuse
    those partial unions.
    """
    windows = validate_windows(windows)
    matching_windows = F.filter(
        lit(list(windows)), lambda days_back: days_back >= col("age")
    )
    return (
        filter_to_lookback(account_sketches, as_of, windows[-1])
        .groupBy("client", "account_id", matching_windows.alias("windows"))
        .agg(hll_union_agg("sketch").alias("sketch"))
        .withColumn("days_back", explode("windows"))
        .groupBy("client", lit(as_of).alias("as_of"), "days_back", "account_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"))
    )


def estimate_rolling_module_users(
    events: DataFrame,
    first_run: date,
    last_run: date,
    windows: Windows = (30, YEAR_DAYS),
) -> DataFrame:
    """Estimate distinct users per module and window for every run date.

    HLL sketches do not support removal, so run dates are split into window-sized blocks. Within
    a block, each window combines a prefix union of the days that have entered with a suffix
    union of those yet to exit. Each union merges a daily sketch once, not once per run date.
    """
    windows = validate_windows(windows)
    events_in_range = events.filter(
        in_date_range(days_before(first_run, windows[-1]), last_run)
    )
    n_runs = (last_run - first_run).days + 1
    boundaries = _compute_window_boundaries(
        build_daily_user_sketches(events_in_range, "module"), first_run, n_runs, windows
    )

    block_window = Window.partitionBy("client", "module", "days_back", "block")
    prefix_window = block_window.orderBy("run")
    suffix_window = block_window.orderBy(desc("run")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_end = (col("block") + 1) * col("days_back")
    sketch = hll_union(
        hll_union_agg("entering").over(prefix_window),
        hll_union_agg("leaving").over(suffix_window),
        True,
    )
    intervals = boundaries.select(
        "client",
        "module",
        "days_back",
        "run",
        least(lead("run").over(prefix_window), block_end, lit(n_runs)).alias("end"),
        (
            count("entering").over(prefix_window) + count("leaving").over(suffix_window)
        ).alias("n_days"),
        hll_sketch_estimate(sketch).alias("approx_users"),
    )
    return (
        intervals.filter((col("n_days") > 0) & (col("run") < col("end")))
        .withColumn("run", explode(sequence("run", col("end") - 1)))
        .withColumn("as_of", date_add(lit(first_run), col("run").cast("int")))
        .select("client", "module", "as_of", "days_back", "approx_users")
    )


def _compute_window_boundaries(
    sketches: DataFrame, first_run: date, n_runs: int, windows: tuple[int, ...]
) -> DataFrame:
    """Return offsets from `first_run` where a sketch enters or exits a window or a block starts."""
    days_back = col("days_back")
    entry_offset = datediff("event_date", lit(first_run)) + 1
    exit_offset = entry_offset + days_back
    offsets = array_distinct(
        array(entry_offset, exit_offset - pmod(exit_offset, days_back), exit_offset)
    )
    run_offset = col("run")
    return (
        sketches.withColumn("days_back", explode(lit(list(windows))))
        .withColumn("run", explode(offsets))
        .withColumns(
            {
                "block": floor(run_offset / days_back),
                "entering": when(run_offset == entry_offset, col("sketch")),
                "leaving": when(run_offset == exit_offset, col("sketch")),
            }
        )
        .filter((col("block") * days_back).between(0, n_runs - 1))
        .repartition("client", "module", "days_back", "block")
        .groupBy("client", "module", "days_back", "block", "run")
        .agg(F.max("entering").alias("entering"), F.max("leaving").alias("leaving"))
    )


def build_monthly_user_sketches(events: DataFrame) -> DataFrame:
    """Build a theta `sketch` of users per module and month. Theta sketches support intersection."""
    return (
        events.dropna(subset="user_id")
        .groupBy("client", "module", trunc("event_date", "month").alias("month_start"))
        .agg(theta_sketch_agg("user_id", THETA_PRECISION).alias("sketch"))
    )


def estimate_returning_users(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate the intersection and union of a module's users across two consecutive months."""
    module_window = Window.partitionBy("client", "module").orderBy("month_start")
    month_pairs = monthly_sketches.withColumns(
        {
            "month_before": lag("month_start").over(module_window),
            "before": lag("sketch").over(module_window),
        }
    )
    intersection_size = theta_sketch_estimate(theta_intersection("sketch", "before"))
    union_size = theta_sketch_estimate(theta_union("sketch", "before", THETA_PRECISION))
    return month_pairs.filter(
        add_months("month_before", 1) == col("month_start")
    ).select(
        "client",
        "module",
        "month_start",
        least(intersection_size, union_size).alias("approx_returning"),
        union_size.alias("approx_either"),
    )


def estimate_frequent_activities(
    events: DataFrame, as_of: date, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find activities that make up at least `min_share` of a client's events in the rolling year.

    Counts are accurate to within `max_error` of the total, and no activity with a share below
    `min_share - max_error` is returned. A frequent-items sketch that tracks n items has an error
    below 3.5 / n, and is sized here for half of the allowed error.
    """
    share_threshold = min_share - max_error / 2
    top_k = int(1 / (min_share - max_error)) + 1
    max_items_tracked = int(7 / max_error) + 1
    return (
        events.filter(in_window(as_of, YEAR_DAYS) & col("activity").isNotNull())
        .groupBy("client")
        .agg(
            expr(f"approx_top_k(activity, {top_k}, {max_items_tracked})").alias("top"),
            count("*").alias("n_total"),
        )
        .select("client", inline("top").alias("activity", "approx_events"), "n_total")
        .filter(col("approx_events") >= share_threshold * col("n_total"))
    )


def estimate_arrival_delays(events: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate quantiles of the delay from `ts` to `arrived_at` per client and month.

    The relative rank error is at most 1 / `accuracy`.
    """
    delay = millis_between(col("ts"), col("arrived_at"))
    monthly_delays = (
        events.dropna(subset="ts")
        .select(
            "client",
            trunc("event_date", "month").alias("month_start"),
            delay.alias("delay"),
        )
        .groupBy("client", "month_start")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("delay", list(DELAY_QUANTILES.values()), accuracy).alias(
                "delays"
            ),
        )
    )
    quantiles = {
        name: col("delays")[index] for index, name in enumerate(DELAY_QUANTILES)
    }
    return monthly_delays.withColumns(quantiles).drop("delays")
