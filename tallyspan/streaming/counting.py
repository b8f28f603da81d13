"""Exact distinct counts over a stream.

Previously counted values are stored in a table rather than in Spark's state store, which could
never evict them and would receive a high-volume user's rows without partial aggregation. Each
batch identifies the new values and increments the counts accordingly.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyspan.storage.scratch import staged
from tallyspan.storage.tables import KeyedTable, Table
from tallyspan.streaming.runner import Batch


def count_new_values(
    batch: Batch,
    new_values: DataFrame,
    counted_values: Table,
    counts: KeyedTable,
    compute_increments: Callable[[DataFrame], DataFrame],
) -> None:
    """Increment `counts` for `new_values`, then append those values to `counted_values`.

    This order ensures that a batch replayed after an interruption finds the same new values.
    """
    if not batch.is_new_to(counted_values):
        return
    with staged(new_values) as staged_values:
        if batch.is_new_to(counts.table):
            counts.upsert(compute_increments(staged_values), batch.receipt)
        counted_values.append(staged_values, batch.receipt)
