"""PageRank of each client's activities over the graph of user transitions.

Teleportation is uniform across a client's activities, so the scores are proportional to the
solution of `visits = 1 + sum of incoming contributions`. This is solved iteratively for all
clients at once, with one join and one aggregation per iteration. Per-client totals are needed
only every six iterations.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyspan.joins import with_group_totals
from tallyspan.operators.journeys import build_transitions
from tallyspan.storage.scratch import saved, staged

DAMPING = 0.85
EDGES_PER_PART = 1_000_000

_STEPS_PER_JOB = 6
_NODE_KEY = ("client", "activity")


def activity_rank(events: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """Compute each activity's stationary probability. Scores sum to 1 per client.

    Stops when the maximum relative change over six iterations is at most `tolerance`.
    """
    transitions = (
        build_transitions(events, "activity")
        .groupBy("client", "source", "target")
        .count()
    )
    with staged(transitions) as transitions, staged(_build_edges(transitions)) as edges:
        visits = _iterate_until_converged(edges, tolerance)
    totals = with_group_totals(visits, ["client"], "activity", total=(F.sum, "visits"))
    return totals.select(*_NODE_KEY, (col("visits") / col("total")).alias("score"))


def _build_edges(transitions: DataFrame) -> DataFrame:
    """Build edges from `activity` to `target` with their damped transition probability (`chance`).

    Outgoing edges are salted by `part` to limit the rows per join key. Each activity also gets a
    zero-probability self-loop, which retains it in every iteration and carries `n_parts`, the
    number of salt values to replicate its visits across.
    """
    edge_counts = with_group_totals(
        transitions.dropna(subset="source").withColumnRenamed("source", "activity"),
        _NODE_KEY,
        "target",
        n_exits=(F.sum, "count"),
        n_edges=(F.sum, lit(1)),
    ).withColumn("n_parts", ceil(col("n_edges") / EDGES_PER_PART))
    weighted_edges = edge_counts.select(
        *_NODE_KEY,
        "target",
        pmod(xxhash64("target"), col("n_parts")).alias("part"),
        (DAMPING * col("count") / col("n_exits")).alias("chance"),
    )
    self_loops = (
        edge_counts.select(*_NODE_KEY, "n_parts")
        .union(transitions.select("client", "target", lit(0)))
        .groupBy(*_NODE_KEY)
        .agg(F.max("n_parts").alias("n_parts"))
        .withColumns({"target": col("activity"), "part": lit(0), "chance": lit(0.0)})
    )
    return weighted_edges.unionByName(self_loops, allowMissingColumns=True)


def _iterate_until_converged(edges: DataFrame, tolerance: float) -> DataFrame:
    visits = edges.dropna(subset="n_parts").select(
        *_NODE_KEY, "n_parts", lit(1.0).alias("visits")
    )
    is_salted = not edges.filter(col("n_parts") > 1).isEmpty()
    max_change = F.max(F.abs(1 - col("before") / col("visits")))
    with ExitStack() as stack:
        while True:
            previous = visits.select(*_NODE_KEY, col("visits").alias("before"))
            visits = _normalize_visits(visits)
            for _ in range(_STEPS_PER_JOB):
                visits = _propagate_visits(visits, edges, is_salted)
            with stack.pop_all():
                visits = stack.enter_context(staged(visits))
                if (
                    visits.join(previous, list(_NODE_KEY)).agg(max_change).first()[0]
                    or 0
                ) <= tolerance:
                    return saved(visits)


def _normalize_visits(visits: DataFrame) -> DataFrame:
    """Scale `visits` so each client's teleport mass equals its node count, as at convergence.

    The total is the slowest component to converge, so rescaling saves most of the iterations.
    """
    teleport_mass = col("visits") * when(col("n_parts") > 0, 1 - DAMPING).otherwise(1.0)
    totals = with_group_totals(
        visits,
        ["client"],
        "activity",
        n_jumps=(F.sum, teleport_mass),
        n_nodes=(F.sum, lit(1)),
    )
    return totals.withColumn("visits", col("visits") * col("n_nodes") / col("n_jumps"))


def _propagate_visits(
    visits: DataFrame, edges: DataFrame, is_salted: bool
) -> DataFrame:
    """Run one PageRank iteration.

    Without salting, the output is already partitioned by the next iteration's join key.
    """
    source_visits = visits.select(*_NODE_KEY, "visits")
    join_keys = list(_NODE_KEY)
    if is_salted:
        salt = explode(sequence(lit(0), greatest(col("n_parts") - 1, lit(0))))
        source_visits = visits.select(*_NODE_KEY, "visits", salt.alias("part"))
        join_keys = [*_NODE_KEY, "part"]
    incoming_visits = F.sum(col("visits") * col("chance"))
    return (
        edges.join(source_visits.hint("shuffle_hash"), join_keys)
        .groupBy("client", col("target").alias("activity"))
        .agg(F.max("n_parts").alias("n_parts"), (1 + incoming_visits).alias("visits"))
    )
