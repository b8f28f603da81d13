"""Funnel analysis: conversion and drop-off across a sequence of activities in each module.

Each event carries the latest start time of any matching sequence that leads up to it, computed as
a running maximum per step and lookback window. Time slots are as long as the time limit, so a
valid sequence spans at most two adjacent slots. A high-volume user's events are therefore sorted
one pair of slots at a time, and no self-join is needed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    when,
)

from tallyspan.functions.lookback import DEFAULT_WINDOWS, Windows, validate_windows
from tallyspan.functions.times import epoch_micros, time_slot
from tallyspan.operators.windows import (
    filter_to_lookback,
    min_age_per_key,
    explode_windows,
)

_VISITOR_KEY = ("client", "module", "user_id")


def compute_activity_funnel(
    events: DataFrame,
    as_of: date,
    activities: Sequence[str],
    limit_minutes: int = 30,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute the user count and `conversion` rate per client, window, module and `step`.

    A user reaches a step by performing all `activities` up to it within the lookback window, at
    strictly increasing timestamps, with the last at most `limit_minutes` after the first.
    """
    windows = validate_windows(windows)
    if not activities or limit_minutes < 1:
        raise ValueError(
            "a funnel needs an activity, and a time limit of a minute or more"
        )
    funnel_events = filter_to_lookback(events, as_of, windows[-1]).filter(
        col("activity").isin(*activities)
    )
    slot = time_slot(col("ts"), limit_minutes * 60)
    sequences = min_age_per_key(
        funnel_events.dropna(subset=[*_VISITOR_KEY, "ts"]),
        (*_VISITOR_KEY, "activity", "ts"),
    )
    sequences = sequences.withColumns(
        {"at": epoch_micros(col("ts")), "slots": explode(array(slot, slot + 1))}
    )

    slot_window = Window.partitionBy(*_VISITOR_KEY, "slots").orderBy("at")
    preceding_frame = slot_window.rangeBetween(Window.unboundedPreceding, -1)
    ts_micros = col("at")
    steps = [f"window_of_step_{step}" for step in range(len(activities))]
    for step, activity in zip(steps, activities):
        starts = {}
        for n in windows:
            start = (
                ts_micros
                if step == steps[0]
                else F.max(f"start_{n}").over(preceding_frame)
            )
            is_step = (col("activity") == activity) & (col("age") <= n)
            starts[f"start_{n}"] = when(is_step, start)
        matching_windows = (
            when(ts_micros - col(f"start_{n}") <= limit_minutes * 60e6, n)
            for n in windows
        )
        sequences = sequences.withColumns(starts).withColumn(
            step, coalesce(*matching_windows)
        )

    users = sequences.groupBy(*_VISITOR_KEY).agg(
        *(F.min(step).alias(step) for step in steps)
    )
    step_counts = array(*(count_if(col(step) <= col("days_back")) for step in steps))
    return (
        explode_windows(users.withColumn("age", col(steps[0])), windows)
        .groupBy("client", "days_back", "module")
        .agg(step_counts.alias("reached"))
        .select("*", posexplode("reached").alias("index", "n_users"))
        .select(
            "client",
            "days_back",
            "module",
            (col("index") + 1).alias("step"),
            lit(list(activities))[col("index")].alias("activity"),
            "n_users",
            (col("n_users") / col("reached")[0]).alias("conversion"),
        )
    )
