"""Jobs that delete data from the stores for retention and user erasure requests.

Deleted rows disappear from the tables immediately, even for tools that read them by path. The old
data files are archived until they are purged; `tallyspan.storage.housekeeping` lists them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyspan.functions.lookback import YEAR_DAYS, days_before
from tallyspan.joins import join_lookup
from tallyspan.operators.last_seen import build_state
from tallyspan.plans.stores import count_rows_per_client_day
from tallyspan.storage.housekeeping import archive_unused_folders
from tallyspan.storage.scratch import checkpoint_to_scratch, staged
from tallyspan.storage.tables import Table
from tallyspan.storage.warehouse import Warehouse

_USER_KEY = ["client", "user_id"]


def apply_retention(store: Table, as_of: date) -> DataFrame:
    """Drop partitions more than a year before `as_of` and report row counts per client and day."""
    cutoff_date = days_before(as_of, YEAR_DAYS)
    counts_before = checkpoint_to_scratch(
        count_rows_per_client_day(store.read(), "n_before")
    )
    store.drop(day for day in store.partitions() if day < str(cutoff_date))
    archive_unused_folders(store)
    return (
        counts_before.join(
            count_rows_per_client_day(store.read(), "n_after"),
            ["client", "event_date"],
            "left",
        )
        .fillna({"n_after": 0})
        .withColumn("expired", col("event_date") < cutoff_date)
    )


def erasure_log(warehouse: Warehouse) -> Table:
    """Return the audit log of how many daily usage rows each request matched when first applied."""
    return warehouse.table(
        "erasure_log", "request_id BIGINT, client STRING, n_rows BIGINT"
    )


def erase_users(warehouse: Warehouse, requests: DataFrame, as_of: date) -> None:
    """Delete the requested users from the daily usage store, rewriting only affected partitions.

    The last-seen state for `as_of` is rebuilt from the cleaned store and replaces all saved
    versions, which still contain the users. The audit log is written first, while their rows can
    still be counted.
    """
    store = warehouse.daily_usage
    audit_log = erasure_log(warehouse)
    users = requests.select(*_USER_KEY).dropna().distinct()
    matched = join_lookup(store.read(), users, _USER_KEY, "left_semi")
    with staged(matched.groupBy(*_USER_KEY, "event_date").count()) as daily_counts:
        user_counts = daily_counts.groupBy(*_USER_KEY).agg(
            F.sum("count").alias("n_rows")
        )
        new_requests = requests.join(audit_log.read(), "request_id", "left_anti")
        audit_log.append(
            new_requests.join(user_counts, _USER_KEY, "left").fillna({"n_rows": 0})
        )
        affected_partitions = (
            daily_counts.select(*store.partition_by).distinct().collect()
        )
    cleaned = join_lookup(
        store.read_folders(affected_partitions), users, _USER_KEY, "left_anti"
    )
    store.replace_folders(cleaned, affected_partitions)
    warehouse.last_seen.overwrite(build_state(store.read(), as_of))
    for table in (store, warehouse.last_seen):
        archive_unused_folders(table)
