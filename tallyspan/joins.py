"""Null-safe joins with handling for skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyspan.storage.scratch import checkpoint_to_scratch

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 500_000
N_SALTS = 4096


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join, keeping the key columns from `left`."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table to a narrow `lookup` on possibly skewed or low-cardinality keys.

    The join is null-safe. The lookup's size is measured first, so it should be cheap to read.
    A small lookup is broadcast. Otherwise, hot keys are salted and only their lookup rows are
    replicated.
    """
    if _fits_broadcast(lookup):
        return join_null_safe(rows, broadcast(lookup), keys, how)

    hot_keys = broadcast(_find_hot_keys(rows, keys))
    n_salts = coalesce("n_salts", lit(1))
    salted = join_null_safe(rows, hot_keys, keys, "left").select(
        *rows.columns, pmod(xxhash64(*rows.columns), n_salts).alias("salt")
    )
    replicated = join_null_safe(lookup, hot_keys, keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), n_salts - 1)).alias("salt")
    )
    return join_null_safe(salted, replicated, [*keys, "salt"], how).drop("salt")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe salted join to a `lookup` of any size, without counting or broadcasting.

    The salt is derived from the `spread_by` column, and lookup rows are replicated once per salt
    that occurs for their key. `rows` is read twice.
    """
    salted = _add_salt(rows, spread_by)
    replicated = join_null_safe(
        salted.select(*keys, "salt").distinct(), lookup, keys, "inner"
    )
    return join_null_safe(salted, replicated, [*keys, "salt"], how).drop("salt")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a whole group to one task.

    Each aggregation pairs `F.sum`, `F.min` or `F.max` with its argument. Groups are salted on the
    `spread_by` column, and only one partial aggregate per salt is merged. `rows` is read twice.
    """
    salted = _add_salt(rows, spread_by)
    subtotals = salted.groupBy(*keys, "salt").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    totals = subtotals.groupBy(*keys).agg(
        explode(collect_list("salt")).alias("salt"),
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregations.items()),
    )
    return join_null_safe(salted, totals, [*keys, "salt"], "inner").drop("salt")


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows` to the keys in `lookup`; return all rows if filtering would need a shuffle."""
    lookup_keys = lookup.select(*keys).distinct()
    if not _fits_broadcast(lookup_keys):
        return rows
    return join_null_safe(rows, broadcast(lookup_keys), keys, "left_semi")


def _fits_broadcast(rows: DataFrame) -> bool:
    row_text = struct(*rows.columns).cast("string")
    n_rows, n_bytes = rows.agg(count("*"), F.sum(octet_length(row_text))).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def _add_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn("salt", pmod(xxhash64(spread_by), lit(N_SALTS)))


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the hottest keys needing multiple salts, up to the broadcast limit; others get one."""
    n_salts = ceil(count("*") / ROWS_PER_SALT).alias("n_salts")
    hot_keys = rows.groupBy(*keys).agg(n_salts).filter(col("n_salts") > 1)
    return checkpoint_to_scratch(
        hot_keys.orderBy(desc("n_salts")).limit(MAX_BROADCAST_ROWS)
    )
