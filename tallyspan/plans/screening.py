"""Detect automated users by their peak action rate and exclude their events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tallyspan.joins import join_lookup
from tallyspan.operators.bursts import peak_actions
from tallyspan.schemas import DELIVERY
from tallyspan.storage.scratch import saved
from tallyspan.storage.tables import Table
from tallyspan.storage.warehouse import Warehouse

KEPT = "kept"
EXCLUDED = "set_aside"

_USER_KEY = ["client", "user_id"]


def screened_events(warehouse: Warehouse, verdict: str = KEPT) -> DataFrame:
    """Return the `KEPT` or `EXCLUDED` events as originally delivered."""
    return _get_screened_events_table(warehouse).read([verdict]).drop("verdict")


def screen_automated_users(
    warehouse: Warehouse, deliveries: DataFrame, max_actions: int = 60
) -> DataFrame:
    """Partition `deliveries` by whether their user ever exceeds `max_actions` in 60 seconds.

    Both partitions are written in one pass and committed atomically, so every row is in exactly
    one, even after a failure or rerun. Rows with a null user are kept. Returns each user's peak
    action rate and stored row counts.
    """
    peaks = saved(peak_actions(deliveries))
    table = _get_screened_events_table(warehouse)
    is_automated = col("peak_actions") > max_actions
    verdict = col("verdict")
    automated_users = peaks.filter(is_automated).select(
        *_USER_KEY, lit(EXCLUDED).alias("verdict")
    )
    table.overwrite(
        join_lookup(deliveries, automated_users, _USER_KEY, "left").fillna(
            {"verdict": KEPT}
        )
    )
    return (
        table.read()
        .dropna(subset="user_id")
        .groupBy(*_USER_KEY)
        .agg(
            *(
                count_if(verdict == label).alias(f"n_{label}")
                for label in (KEPT, EXCLUDED)
            )
        )
        .join(peaks, _USER_KEY, "left")
        .fillna({"peak_actions": 0})
        .withColumn("automated", is_automated)
        .select(
            *_USER_KEY,
            "peak_actions",
            "peak_start",
            "automated",
            "n_kept",
            "n_set_aside",
        )
    )


def _get_screened_events_table(warehouse: Warehouse) -> Table:
    schema = f"{DELIVERY}, verdict STRING"
    return warehouse.table(
        "screened_events", schema, ["verdict"], ["event_date", "client"]
    )
