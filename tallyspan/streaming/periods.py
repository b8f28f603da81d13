"""Exact distinct counts per hour and per local day, with no limit on event lateness.

Previously seen values are partitioned by day, aggregates by month, and late rows by arrival
date, so each batch reads and compacts only the partitions it affects.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    hour,
    lit,
    make_dt_interval,
    to_date,
    trunc,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyspan.functions.times import is_late
from tallyspan.operators.local_time import to_local_time, with_local_date
from tallyspan.schemas import DELIVERY
from tallyspan.storage.scratch import staged
from tallyspan.storage.tables import KeyedTable, Table
from tallyspan.storage.warehouse import Warehouse
from tallyspan.streaming.counting import count_new_values
from tallyspan.streaming.runner import Batch, build_batch_writer

_HOUR_KEY = ("client", "module", "hour_start")
_HOUR_SCHEMA = "client STRING, module STRING, hour_start TIMESTAMP_NTZ"
_DAY_KEY = ("client", "local_date")
_DAY_SCHEMA = "client STRING, local_date DATE"


def hourly_usage(warehouse: Warehouse) -> KeyedTable:
    """Return the table of distinct user and activity counts per module and UTC hour.

    The table is partitioned by `month`.
    """
    schema = f"{_HOUR_SCHEMA}, n_users BIGINT, n_activities BIGINT, month DATE"
    table = warehouse.table("hourly_usage", schema, ["month"])
    return KeyedTable(table, {"n_users": F.sum, "n_activities": F.sum})


def count_hourly_usage(warehouse: Warehouse, deliveries: DataFrame) -> DataStreamWriter:
    """Build a writer that updates `hourly_usage`, ignoring events with a null `ts`."""
    counts_table = hourly_usage(warehouse)
    schema = f"{_HOUR_SCHEMA}, day DATE, user_id BIGINT, activity STRING"
    seen_table = warehouse.table("hourly_usage_values", schema, ["day"])
    day = col("ts").cast("date")
    hour_start = day.cast("timestamp_ntz") + make_dt_interval(hours=hour("ts"))
    events = deliveries.dropna(subset="ts").withColumns(
        {"day": day, "hour_start": hour_start}
    )

    def compute_increments(new_values: DataFrame) -> DataFrame:
        return new_values.groupBy(*_HOUR_KEY, _truncate_to_month("day")).agg(
            count("user_id").alias("n_users"), count("activity").alias("n_activities")
        )

    def process_batch(batch: Batch) -> None:
        grouping_sets = [
            [*_HOUR_KEY, "day", "user_id"],
            [*_HOUR_KEY, "day", "activity"],
        ]
        values = (
            batch.rows.groupingSets(grouping_sets, *seen_table.columns)
            .count()
            .drop("count")
        )
        count_new_values(
            batch,
            seen_table.missing(values),
            seen_table,
            counts_table,
            compute_increments,
        )

    return build_batch_writer(
        warehouse,
        "count_hourly_usage",
        events.select(*seen_table.columns),
        process_batch,
    )


def closed_days(warehouse: Warehouse) -> KeyedTable:
    """Return the table of users at close, users to date and late rows per client and local day."""
    count_cols = ("n_users_at_close", "n_users_final", "n_late")
    schema = ", ".join(
        [_DAY_SCHEMA, *(f"{name} BIGINT" for name in count_cols), "month DATE"]
    )
    table = warehouse.table("closed_days", schema, ["month"])
    return KeyedTable(table, dict.fromkeys(count_cols, F.sum))


def late_deliveries(warehouse: Warehouse) -> Table:
    """Return the table of rows that arrived after their client's local day had closed."""
    schema = f"{DELIVERY}, local_date DATE, arrived_on DATE"
    return warehouse.table(
        "late_deliveries", schema, ["arrived_on"], ["local_date", "client"]
    )


def close_local_days(
    warehouse: Warehouse, deliveries: DataFrame, tenants: DataFrame
) -> DataStreamWriter:
    """Build a writer that updates `closed_days` and routes late rows to `late_deliveries`."""
    counts_table = closed_days(warehouse)
    late_table = late_deliveries(warehouse)
    schema = f"{_DAY_SCHEMA}, user_id BIGINT, at_close BOOLEAN"
    seen_table = warehouse.table("closed_days_users", schema, ["local_date"])
    arrived_late = is_late(to_local_time(col("arrived_at")), col("local_date"))
    at_close = explode(when(col("in_time"), lit([False, True])).otherwise(lit([False])))

    def process_batch(batch: Batch) -> None:
        events = with_local_date(batch.rows, tenants).withColumn(
            "is_late", arrived_late
        )
        if batch.is_new_to(late_table):
            late_events = events.filter("is_late").withColumn(
                "arrived_on", to_date("arrived_at")
            )
            late_table.append(late_events, batch.receipt)
        user_stats = events.groupBy(*_DAY_KEY, "user_id").agg(
            bool_or(~col("is_late")).alias("in_time"),
            count_if("is_late").alias("n_late"),
        )
        with staged(user_stats) as users:
            new_users = seen_table.missing(
                users.select(*_DAY_KEY, "user_id", at_close.alias("at_close"))
            )
            count_new_values(
                batch,
                new_users,
                seen_table,
                counts_table,
                partial(_compute_daily_increments, users),
            )

    return build_batch_writer(warehouse, "close_local_days", deliveries, process_batch)


def _truncate_to_month(date_col: str) -> Column:
    return trunc(date_col, "month").alias("month")


def _compute_daily_increments(users: DataFrame, new_users: DataFrame) -> DataFrame:
    at_close = col("at_close")
    user_id = col("user_id")
    return (
        new_users.unionByName(
            users.select(*_DAY_KEY, "n_late"), allowMissingColumns=True
        )
        .groupBy(*_DAY_KEY, _truncate_to_month("local_date"))
        .agg(
            count(when(at_close, user_id)).alias("n_users_at_close"),
            count(when(~at_close, user_id)).alias("n_users_final"),
            F.sum("n_late").alias("n_late"),
        )
    )
