"""Incrementally update the three measures for a run date as its events arrive.

Each counted value is stored with the shortest window that contains it. When a batch moves it into
a shorter window, only the windows it newly enters are incremented. Values and results are bucketed
by a hash of the user, so a batch reads and compacts only the affected buckets.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyspan.functions.lookback import DEFAULT_WINDOWS, Windows, validate_windows
from tallyspan.joins import prefilter_by_keys
from tallyspan.operators.measures import MEASURES, Measure
from tallyspan.operators.windows import filter_to_lookback, explode_windows
from tallyspan.schemas import RESULT, RESULT_KEY, USAGE_KEY
from tallyspan.storage.tables import KeyedTable
from tallyspan.storage.warehouse import Warehouse
from tallyspan.streaming.counting import count_new_values
from tallyspan.streaming.runner import Batch, build_batch_writer

N_BUCKETS = 64

_ACCOUNT_KEY = ("client", "account_id")
_VALUE_KEY = ("part", "client", "measure", "account_id", "user_id", "module", "value")
_COUNTED_VALUES_SCHEMA = (
    "client STRING, measure STRING, account_id BIGINT, user_id BIGINT, module STRING, "
    "value STRING, age INT, part INT"
)


def live_results(warehouse: Warehouse, as_of: date) -> KeyedTable:
    """Return the running results table for a run date, partitioned by hash bucket (`part`)."""
    table = warehouse.table(f"live_results/{as_of}", f"{RESULT}, part INT", ["part"])
    return KeyedTable(table, {"n": F.sum})


def track_measures(
    warehouse: Warehouse,
    deliveries: DataFrame,
    as_of: date,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataStreamWriter:
    """Upsert each batch's count increments into `live_results`."""
    windows = validate_windows(windows)
    results = live_results(warehouse, as_of)
    counted_values = warehouse.table(
        f"live_results_values/{as_of}", _COUNTED_VALUES_SCHEMA, ["part"], _ACCOUNT_KEY
    )
    shortest_window = coalesce(*(when(col("age") <= n, n) for n in windows))
    events = filter_to_lookback(deliveries, as_of, windows[-1]).select(
        *USAGE_KEY, shortest_window.alias("age")
    )

    def compute_increments(new_values: DataFrame) -> DataFrame:
        return (
            explode_windows(new_values.withColumn("as_of", lit(as_of)), windows)
            .filter(_is_below_earlier_age(col("days_back")))
            .groupBy(*RESULT_KEY)
            .agg(count("value").alias("n"))
            .withColumn("part", _hash_bucket())
        )

    def upsert_batch(batch: Batch) -> None:
        df = batch.rows.withColumn("part", _hash_bucket())
        new_values = _find_values_entering_windows(
            df, counted_values.read(counted_values.partitions_of(df))
        )
        count_new_values(batch, new_values, counted_values, results, compute_increments)

    return build_batch_writer(
        warehouse, f"track_measures_{as_of}", events, upsert_batch
    )


def _hash_bucket() -> Column:
    return pmod(xxhash64(*_ACCOUNT_KEY, "user_id"), lit(N_BUCKETS)).cast("int")


def _find_values_entering_windows(
    events: DataFrame, counted_values: DataFrame
) -> DataFrame:
    """Return the values in `events` that newly enter a window, with their `earlier_age`."""
    existing = prefilter_by_keys(counted_values, events, _ACCOUNT_KEY)
    return (
        events.select(
            "part", "client", inline(array(*map(_build_measure_value, MEASURES))), "age"
        )
        .unionByName(
            existing.withColumnRenamed("age", "earlier_age"), allowMissingColumns=True
        )
        .groupBy(*_VALUE_KEY)
        .agg(F.min("age").alias("age"), F.min("earlier_age").alias("earlier_age"))
        .filter(col("age").isNotNull() & _is_below_earlier_age(col("age")))
    )


def _is_below_earlier_age(days: Column) -> Column:
    return col("earlier_age").isNull() | (days < col("earlier_age"))


def _build_measure_value(measure: Measure) -> Column:
    """Build a struct of the measure's name, its grouping columns and the value to count."""
    group_columns = [
        when(lit(name in measure.group), col(name)).alias(name)
        for name in ("account_id", "user_id", "module")
    ]
    value = col(measure.counted).cast("string").alias("value")
    return struct(lit(measure.name).alias("measure"), *group_columns, value)
