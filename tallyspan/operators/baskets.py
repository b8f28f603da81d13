"""Market basket analysis of modules that are used together.

A basket is the sorted set of modules a user has used, so its size is bounded by the number of
modules regardless of event volume. Users with identical baskets are aggregated into one weighted
row. Itemsets are generated from that row and partially aggregated in the same task, which avoids
a self-join and a shuffle of per-user itemsets.
"""

from datetime import date
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    posexplode,
    sort_array,
)

from tallyspan.functions.lookback import in_window
from tallyspan.joins import join_lookup
from tallyspan.storage.scratch import checkpoint_to_scratch

# Itemset generation is spread across tasks for baskets with more modules than this.
WIDE_BASKET = 200


def get_distinct_user_modules(events: DataFrame) -> DataFrame:
    """Return distinct (`client`, `user_id`, `module`) rows, dropping any that contain a null."""
    return events.select("client", "user_id", "module").dropna().distinct()


def count_shared_users(user_modules: DataFrame) -> DataFrame:
    """Count shared users (`n_both`) for each co-occurring pair with `module_a < module_b`."""
    pair = col("modules")
    return (
        _extend_itemsets(
            _build_singleton_itemsets(_build_weighted_baskets(user_modules))
        )
        .groupBy("client", pair[0].alias("module_a"), pair[1].alias("module_b"))
        .agg(F.sum("weight").alias("n_both"))
    )


def module_affinity(events: DataFrame, as_of: date, days_back: int = 90) -> DataFrame:
    """Compute the Jaccard index and lift for each pair of modules that share a user."""
    user_modules = checkpoint_to_scratch(
        get_distinct_user_modules(events.filter(in_window(as_of, days_back)))
    )
    module_counts = user_modules.groupBy("client", "module").count()
    n_a, n_b, n_both = (col(name).cast("double") for name in ("n_a", "n_b", "n_both"))
    return (
        count_shared_users(user_modules)
        .join(module_counts.toDF("client", "module_a", "n_a"), ["client", "module_a"])
        .join(module_counts.toDF("client", "module_b", "n_b"), ["client", "module_b"])
        .transform(join_lookup, _count_client_users(user_modules), ["client"])
        .select(
            "client",
            "module_a",
            "module_b",
            "n_a",
            "n_b",
            "n_both",
            (n_both / (n_a + n_b - n_both)).alias("jaccard"),
            (n_both * col("client_users") / (n_a * n_b)).alias("lift"),
        )
    )


def frequent_module_sets(
    events: DataFrame,
    as_of: date,
    days_back: int = 90,
    min_support: Fraction = Fraction(1, 10),
    min_users: int = 2,
    max_size: int = 4,
) -> DataFrame:
    """Find each client's itemsets of 2 to `max_size` modules that meet `min_support` and `min_users`.

    Itemsets are extended one module at a time, and infrequent ones are pruned. Pruning loses no
    results because every subset of a frequent itemset is also frequent (the Apriori property).
    """
    user_modules = checkpoint_to_scratch(
        get_distinct_user_modules(events.filter(in_window(as_of, days_back)))
    )
    client_users = _count_client_users(user_modules)
    n_users = col("n_users")
    total_users = col("client_users")
    has_support = (
        n_users * min_support.denominator >= total_users * min_support.numerator
    )

    def filter_frequent(counts: DataFrame) -> DataFrame:
        return checkpoint_to_scratch(
            join_lookup(counts, client_users, ["client"])
            .filter(has_support & (n_users >= min_users))
            .select(*counts.columns, (n_users / total_users).alias("support"))
        )

    frequent_modules = filter_frequent(
        user_modules.groupBy("client", "module").agg(count("*").alias("n_users"))
    )
    candidates = _build_singleton_itemsets(
        checkpoint_to_scratch(
            _build_weighted_baskets(
                _filter_to_allowed(user_modules, frequent_modules, "module")
            )
        )
    )
    levels = []
    for _ in range(2, max_size + 1):
        if levels:
            candidates = _filter_to_allowed(candidates, levels[-1], "modules")
        candidates = _extend_itemsets(candidates)
        counts = candidates.groupBy("client", "modules").agg(
            F.sum("weight").alias("n_users")
        )
        levels.append(filter_frequent(counts))
    return reduce(DataFrame.unionByName, levels)


def _count_client_users(user_modules: DataFrame) -> DataFrame:
    n_users = count_distinct("user_id").alias("client_users")
    return checkpoint_to_scratch(user_modules.groupBy("client").agg(n_users))


def _build_weighted_baskets(user_modules: DataFrame) -> DataFrame:
    """Return distinct baskets weighted by user count.

    Each row starts with an empty itemset (`modules`) and the modules left to add (`later`).
    """
    return (
        user_modules.groupBy("client", "user_id")
        .agg(sort_array(collect_list("module")).alias("later"))
        .groupBy("client", "later")
        .agg(count("*").alias("weight"))
        .withColumn("modules", array().cast("array<string>"))
    )


def _build_singleton_itemsets(baskets: DataFrame) -> DataFrame:
    """Build single-module itemsets, repartitioning those from wide baskets across all cores.

    The partition count is explicit so Spark does not coalesce these small partitions before
    their rows are exploded.
    """
    singletons = _extend_itemsets(baskets)
    is_wide = array_size("later") > WIDE_BASKET
    n_cores = baskets.sparkSession.sparkContext.defaultParallelism
    repartitioned = singletons.filter(is_wide).repartition(n_cores, "modules", "later")
    return singletons.filter(~is_wide).union(repartitioned)


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one module, producing one row per module in `later`."""
    return itemsets.select("*", posexplode("later").alias("index", "module")).select(
        "client",
        array_append("modules", col("module")).alias("modules"),
        F.slice("later", col("index") + 2, array_size("later")).alias("later"),
        "weight",
    )


def _filter_to_allowed(df: DataFrame, allowed: DataFrame, column: str) -> DataFrame:
    return join_lookup(
        df, allowed.select("client", column), ["client", column], "left_semi"
    )
