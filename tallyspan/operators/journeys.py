"""User journeys: sessions and transitions derived from time-ordered events.

A single service user can generate a large share of all events. To avoid skew, such a user's
events are split into chunks that are sorted separately, and only boundary rows are shared
between tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    make_dt_interval,
    spark_partition_id,
    struct,
    when,
)

from tallyspan.functions.times import time_slot
from tallyspan.joins import join_lookup
from tallyspan.storage.scratch import checkpoint_to_scratch

IDLE_MINUTES = 30
MAX_SORTED_EVENTS = 100_000

_USER_KEY = ("client", "user_id")


def sessionize(events: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Group each user's events into sessions that end after more than `idle_minutes` of inactivity.

    Events in the same time slot of that length always share a session, so sessions are computed
    over slots. The number of slots per user is bounded by the date range, regardless of volume.
    """
    slotted_events = events.dropna(subset=["user_id", "ts"]).withColumn(
        "slot", time_slot(col("ts"), idle_minutes * 60)
    )
    user_window = Window.partitionBy(*_USER_KEY).orderBy("slot")
    is_same_session = _within_minutes(
        lag("last_ts").over(user_window), col("first_ts"), idle_minutes
    )
    slots = (
        slotted_events.groupBy(*_USER_KEY, "slot")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn("opens_at", when(is_same_session, None).otherwise(col("first_ts")))
        .select(
            *_USER_KEY,
            "slot",
            "last_ts",
            F.max("opens_at").over(user_window).alias("session_start"),
        )
    )
    return (
        slotted_events.select(*_USER_KEY, "slot", "module", "activity")
        .distinct()
        .join(slots, [*_USER_KEY, "slot"])
        .groupBy(*_USER_KEY, "session_start")
        .agg(
            F.max("last_ts").alias("session_end"),
            count_distinct("module").alias("n_modules"),
            count_distinct("activity").alias("n_activities"),
        )
    )


def build_transitions(
    events: DataFrame, column: str, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Return one row per distinct (user, `ts`, value of `column`), with the value as `target`.

    `source` is the previous value, ordered by timestamp and then value, if it differs from
    `target` and occurred at most `idle_minutes` earlier. Otherwise it is null.
    """
    user_events = events.select(*_USER_KEY, "ts", col(column).alias("target")).dropna()
    chunk_window = Window.partitionBy(*_USER_KEY, "piece").orderBy("ts", "target")
    previous = lag("target").over(chunk_window)
    is_within_timeout = _within_minutes(
        lag("ts").over(chunk_window), col("ts"), idle_minutes
    )
    return (
        _split_skewed_users(user_events)
        .withColumn(
            "source", when(is_within_timeout & (previous != col("target")), previous)
        )
        .filter(col("is_lead_in").isNull())
        .select(*_USER_KEY, "source", "target")
    )


def module_transitions(
    events: DataFrame, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Count transitions and users per module pair, with the share of the source module's exits."""
    transitions = build_transitions(events, "module", idle_minutes).dropna(
        subset="source"
    )
    total_exits = F.sum("n_moves").over(Window.partitionBy("client", "from_module"))
    return (
        transitions.withColumnsRenamed({"source": "from_module", "target": "to_module"})
        .groupBy("client", "from_module", "to_module")
        .agg(count("*").alias("n_moves"), count_distinct("user_id").alias("n_users"))
        .withColumn("share", col("n_moves") / total_exits)
    )


def _split_skewed_users(events: DataFrame) -> DataFrame:
    """Deduplicate events and split those of skewed users into consecutive chunks of similar size.

    Each chunk (`piece`) starts with a copy of the previous chunk's last row, flagged `is_lead_in`.
    """
    event_counts = events.groupBy(*_USER_KEY).count()
    skewed_users = checkpoint_to_scratch(
        event_counts.filter(col("count") > MAX_SORTED_EVENTS).drop("count")
    )
    if skewed_users.isEmpty():
        return events.distinct().withColumns({"piece": lit(0), "is_lead_in": lit(None)})

    # Range boundaries are sampled, so checkpoint to ensure both uses below see the same chunks.
    chunks = checkpoint_to_scratch(
        join_lookup(events, skewed_users, _USER_KEY, "left_semi")
        .distinct()
        .repartitionByRange(*_USER_KEY, "ts", "target")
        .withColumn("piece", spark_partition_id())
    )
    next_chunk = lead("piece").over(Window.partitionBy(*_USER_KEY).orderBy("piece"))
    boundary_rows = (
        chunks.groupBy(*_USER_KEY, "piece")
        .agg(F.max(struct("ts", "target")).alias("last"))
        .select(
            *_USER_KEY,
            "last.*",
            next_chunk.alias("piece"),
            lit(True).alias("is_lead_in"),
        )
    )
    non_skewed = (
        join_lookup(events, skewed_users, _USER_KEY, "left_anti")
        .distinct()
        .withColumn("piece", lit(0))
    )
    return non_skewed.unionByName(chunks).unionByName(
        boundary_rows, allowMissingColumns=True
    )


def _within_minutes(earlier: Column, later: Column, minutes: int) -> Column:
    return later <= earlier + make_dt_interval(mins=lit(minutes))
