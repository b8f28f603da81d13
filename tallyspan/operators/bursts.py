"""Each user's peak activity in any 60-second window, used for bot detection.

A 60-second window covers the rest of one clock minute and the start of the next. Running sums
partitioned by user and minute give both counts, so even the busiest user's events are sorted one
minute at a time, and no sliding frame is recomputed for each row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from tallyspan.functions.times import epoch_micros, time_slot

_USER_KEY = ("client", "user_id")


def peak_actions(events: DataFrame) -> DataFrame:
    """Return each user's peak count of distinct actions in 60 seconds, and when the peak started.

    Ties resolve to the earliest start. Events without a user or timestamp are ignored.
    """
    actions = (
        events.dropna(subset=["user_id", "ts"])
        .select(*_USER_KEY, "ts", "module", "activity")
        .distinct()
        .select(*_USER_KEY, "ts", explode(lit([0, 1])).alias("minutes_ahead"))
    )
    is_current_minute = col("minutes_ahead") == 0
    offsets = actions.groupBy(
        *_USER_KEY,
        (time_slot(col("ts"), 60) - col("minutes_ahead")).alias("minute"),
        pmod(epoch_micros(col("ts")), lit(60_000_000)).alias("offset"),
    ).agg(
        count_if(is_current_minute).alias("n_own"),
        count_if(~is_current_minute).alias("n_next"),
        F.min(when(is_current_minute, col("ts"))).alias("start"),
    )
    minute_window = Window.partitionBy(*_USER_KEY, "minute").orderBy("offset")
    preceding_frame = minute_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    net_change = coalesce(
        F.sum(col("n_next") - col("n_own")).over(preceding_frame), lit(0)
    )
    return (
        offsets.withColumn("n", F.sum("n_own").over(full_frame) + net_change)
        .dropna(subset="start")
        .groupBy(*_USER_KEY)
        .agg(
            F.max("n").alias("peak_actions"),
            min_by("start", struct(-col("n"), "start")).alias("peak_start"),
        )
    )
