"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The edge count never increases, the number of iterations is logarithmic in the longest path, and
high-degree nodes are split across tasks. Nothing is collected or broadcast.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tallyspan.joins import join_salted, with_group_totals
from tallyspan.storage.scratch import saved, staged


def find_connected_components(links: DataFrame) -> DataFrame:
    """Given edges with `low < high`, link each node to the minimum id in its component."""
    with ExitStack() as stack:
        links = stack.enter_context(staged(links.select("low", "high").distinct()))
        while not _is_star_forest(links):
            for step in (_large_star, _small_star):
                links = stack.enter_context(staged(step(links).distinct()))
        return saved(links)


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = links.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    joined = join_salted(
        links, min_neighbours.withColumnRenamed("node", "low"), ["low"], "high", "left"
    )
    return joined.select(coalesce("least", "low").alias("low"), "high")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the minimum id among them."""
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    with_min_neighbour = with_group_totals(links, ["high"], "low", least=(F.min, "low"))
    return with_min_neighbour.select(col("least").alias("low"), high.alias("high"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("open")
    )
    return nodes.filter("open").count() == 0
