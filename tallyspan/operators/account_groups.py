"""Groups of accounts linked directly or transitively by shared users.

The groups are connected components, found with the large-star and small-star steps of Kiveris
et al., "Connected Components in MapReduce and Beyond" (2014). Each of a user's accounts is linked
only to that user's minimum account ID. The edge count never grows after that, and the number of
iterations is logarithmic in the path length.
"""

from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from tallyspan.functions.lookback import YEAR_DAYS, in_window
from tallyspan.joins import join_lookup
from tallyspan.storage.scratch import checkpoint_to_scratch, staged


def linked_accounts(
    events: DataFrame, as_of: date, days_back: int = YEAR_DAYS
) -> DataFrame:
    """Return each account with its group's minimum account ID and distinct account and user counts."""
    recent_events = events.filter(in_window(as_of, days_back))
    members = checkpoint_to_scratch(
        recent_events.select("client", "account_id", "user_id").dropna().distinct()
    )
    min_accounts = members.groupBy("client", "user_id").agg(
        F.min("account_id").alias("low")
    )
    links = checkpoint_to_scratch(
        join_lookup(members, min_accounts, ["client", "user_id"])
        .groupBy("client", col("account_id").alias("high"), "low")
        .agg(count("*").alias("n_users"))
    )
    is_min_account = col("high") == col("low")
    roots = _find_connected_components(links.filter(~is_min_account).drop("n_users"))

    # A user's accounts all share a group, so counting users only at their minimum account is exact.
    accounts = checkpoint_to_scratch(
        links.groupBy("client", "high")
        .agg(F.sum(when(is_min_account, col("n_users"))).alias("own_users"))
        .join(roots, ["client", "high"], "left")
        .withColumns({"account_id": col("high"), "group_id": coalesce("low", "high")})
    )
    group_sizes = accounts.groupBy("client", "group_id").agg(
        count("*").alias("n_accounts"), F.sum("own_users").alias("n_users")
    )
    return join_lookup(accounts, group_sizes, ["client", "group_id"]).select(
        "client", "account_id", "group_id", "n_accounts", "n_users"
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root node (`high`) to the minimum ID in its connected component (`low`)."""
    with ExitStack() as stack:
        links = stack.enter_context(staged(links))
        while not _is_star_forest(links):
            for step in (_large_star, _small_star):
                links = stack.enter_context(staged(step(links).distinct()))
        return checkpoint_to_scratch(links)


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("client", "high").agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's `low` node with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("high", "low")
    return join_lookup(links, min_neighbours, ["client", "low"], "left").select(
        "client", "high", coalesce("least", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return join_lookup(links, _find_min_neighbours(links), ["client", "high"]).select(
        "client", high.alias("high"), col("least").alias("low")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = links.unpivot("client", ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("client", "node").agg(
        count("*").alias("n_links"), bool_or(col("end") == "high").alias("points_on")
    )
    return nodes.filter(col("points_on") & (col("n_links") > 1)).isEmpty()
