"""Jobs that store user sketches, so estimates can be computed without scanning the events."""

from pyspark.sql import DataFrame

from tallyspan.operators.sketches import (
    build_daily_user_sketches,
    build_monthly_user_sketches,
)
from tallyspan.storage.tables import Table
from tallyspan.storage.updates import replace_client_days
from tallyspan.storage.warehouse import Warehouse


def summarise_account_days(warehouse: Warehouse, events: DataFrame) -> Table:
    """Save a sketch per account and day, overwriting the partitions covered by `events`."""
    schema = "client STRING, account_id BIGINT, event_date DATE, sketch BINARY"
    table = warehouse.table("account_day_sketches", schema, ["event_date", "client"])
    replace_client_days(table, build_daily_user_sketches(events, "account_id"), events)
    return table


def summarise_module_months(warehouse: Warehouse, events: DataFrame) -> Table:
    """Save a sketch per module and month; `events` must cover each month from its first day."""
    schema = "client STRING, module STRING, month_start DATE, sketch BINARY"
    table = warehouse.table("module_month_sketches", schema, ["month_start", "client"])
    sketches = build_monthly_user_sketches(events)
    replace_client_days(table, sketches, sketches)
    return table
