"""Streaming alerts for inactive accounts.

An account's state is its set of active dates, so it is bounded by the number of calendar days.
Whenever a batch updates an account, its inactivity gaps are recomputed and replace the previous
ones, so a late event shortens, splits or retracts the alert covering its date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    get,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyspan.storage.tables import KeyedTable
from tallyspan.storage.warehouse import Warehouse
from tallyspan.streaming.runner import Batch, build_batch_writer

INACTIVITY_THRESHOLD_DAYS = 14

_SCHEMA = (
    "client STRING, account_id BIGINT, n_active_days INT, "
    "silences ARRAY<STRUCT<silent_from DATE, n_days INT, resumed_on DATE>>"
)


def read_inactivity_alerts(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Read the current alerts; `resumed_on` is null while the account is still inactive."""
    return (
        _get_account_state_table(warehouse, as_of)
        .read()
        .select("client", "account_id", inline("silences"))
    )


def watch_accounts(
    warehouse: Warehouse,
    deliveries: DataFrame,
    as_of: date,
    silent_days: int = INACTIVITY_THRESHOLD_DAYS,
) -> DataStreamWriter:
    """Maintain an alert for each inactivity gap of at least `silent_days` days before `as_of`."""
    account_state = _get_account_state_table(warehouse, as_of)
    active_days = (
        deliveries.filter(col("account_id").isNotNull() & (col("event_date") < as_of))
        .groupBy("client", "account_id")
        .agg(sort_array(collect_set("event_date")).alias("days"))
    )
    derived_columns = {
        "n_active_days": array_size("days"),
        "silences": _find_inactivity_gaps(col("days"), as_of, silent_days),
    }

    def upsert_batch(batch: Batch) -> None:
        account_state.upsert(batch.rows.withColumns(derived_columns))

    return build_batch_writer(
        warehouse, f"watch_accounts_{as_of}", active_days, upsert_batch
    )


def _get_account_state_table(warehouse: Warehouse, as_of: date) -> KeyedTable:
    """Return the per-account gap table. `n_active_days` only grows, so its max is the latest."""
    aggregations = {
        "n_active_days": F.max,
        "silences": lambda name: max_by(name, "n_active_days"),
    }
    return KeyedTable(
        warehouse.table(f"account_silences/{as_of}", _SCHEMA), aggregations
    )


def _find_inactivity_gaps(active_days: Column, as_of: date, silent_days: int) -> Column:
    def build_gap_after(day: Column, index: Column) -> Column:
        resumed_on = get(active_days, index + 1)
        return struct(
            date_add(day, 1).alias("silent_from"),
            (datediff(coalesce(resumed_on, lit(as_of)), day) - 1).alias("n_days"),
            resumed_on.alias("resumed_on"),
        )

    return F.filter(
        transform(active_days, build_gap_after),
        lambda gap: gap["n_days"] >= silent_days,
    )
