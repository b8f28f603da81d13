"""Per-user module recommendations using item-to-item collaborative filtering.

Module similarity is the cosine similarity of their user sets. A candidate's score is the sum of
its similarities to the modules the user has used. Popularity breaks ties and is the fallback
when there are too few similar modules.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    floor,
    least,
    lit,
    reverse,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
)

from tallyspan.functions.lookback import in_date_range
from tallyspan.joins import join_lookup
from tallyspan.models.outcome import ModelResult
from tallyspan.operators.baskets import get_distinct_user_modules, count_shared_users
from tallyspan.storage.scratch import checkpoint_to_scratch

_USER_KEY = ["client", "user_id"]
_USER_MODULE_KEY = ["client", "user_id", "module"]
# Sum similarities as integers so that floating-point summation order cannot affect ties.
_SIMILARITY_SCALE = 10**9


def recommend_modules(
    events: DataFrame, cutoff: date, as_of: date, top_k: int = 3
) -> ModelResult:
    """Recommend up to `top_k` modules per user, trained on events before `cutoff`.

    `adopted` flags recommendations used on or after `cutoff` and before `as_of`. The report
    compares the hit rate with a popularity baseline.
    """
    history = checkpoint_to_scratch(
        get_distinct_user_modules(events.filter(col("event_date") < cutoff))
    )
    popularity_window = Window.partitionBy("client").orderBy(desc("n_users"), "module")
    modules = checkpoint_to_scratch(
        history.groupBy("client", "module")
        .agg(count("*").alias("n_users"))
        .withColumn("rank", row_number().over(popularity_window))
    )
    adoptions = checkpoint_to_scratch(
        get_distinct_user_modules(events.filter(in_date_range(cutoff, as_of)))
        .join(history, _USER_MODULE_KEY, "left_anti")
        .join(history.select(*_USER_KEY).distinct(), _USER_KEY, "left_semi")
        .transform(join_lookup, modules, ["client", "module"], "left_semi")
        .withColumn("adopted", lit(True))
    )
    candidates = checkpoint_to_scratch(_rank_candidates(history, modules, top_k))
    top_candidates = candidates.filter(col("place") <= top_k).join(
        adoptions, _USER_MODULE_KEY, "left"
    )
    recommendations = top_candidates.fillna({"adopted": False}).select(
        *_USER_KEY, "place", "module", "adopted"
    )
    return ModelResult(
        recommendations, _compute_hit_rates(adoptions, candidates, top_k)
    )


def _rank_candidates(history: DataFrame, modules: DataFrame, top_k: int) -> DataFrame:
    """Return each user's top candidates by score (`place`) or popularity (`baseline_place`).

    Candidates are generated from seeds: the user's own modules, plus enough popularity ranks to
    cover `top_k` unused modules. Modules not reachable from a seed cannot rank in the top `top_k`.
    """
    ranks = sequence(lit(1), array_size("own") + top_k)
    seeds = concat(
        transform("own", lambda module: _seed_struct(module=module)),
        transform(ranks, lambda rank: _seed_struct(rank=rank)),
    )
    user_window = Window.partitionBy(*_USER_KEY)
    return (
        history.groupBy(*_USER_KEY)
        .agg(collect_list("module").alias("own"))
        .select(*_USER_KEY, explode(seeds).alias("seed"))
        .transform(
            join_lookup, _map_seeds_to_candidates(history, modules), ["client", "seed"]
        )
        .groupBy(*_USER_MODULE_KEY, "rank")
        .agg(F.sum("score").alias("score"), bool_or("is_own").alias("is_own"))
        .filter(~col("is_own"))
        .withColumn(
            "place", row_number().over(user_window.orderBy(desc("score"), "rank"))
        )
        .withColumn("baseline_place", row_number().over(user_window.orderBy("rank")))
        .filter(least("place", "baseline_place") <= top_k)
    )


def _seed_struct(module: Column | None = None, rank: Column | None = None) -> Column:
    return struct(lit(module), lit(rank)).cast("STRUCT<module STRING, rank INT>")


def _map_seeds_to_candidates(history: DataFrame, modules: DataFrame) -> DataFrame:
    """Build the lookup table from seeds to scored candidates.

    A module seed maps to itself and to every module it shares a user with. A rank seed maps to
    the module with that popularity rank.
    """
    pair = array("module_a", "module_b")
    cosine = col("n_both") / sqrt(col("n_users").cast("double") * col("n_own"))
    similarities = (
        count_shared_users(history)
        .withColumn("pair", explode(array(pair, reverse(pair))))
        .withColumns({"own": col("pair")[0], "module": col("pair")[1]})
        .join(modules.drop("rank").toDF("client", "own", "n_own"), ["client", "own"])
        .join(modules, ["client", "module"])
        .withColumns(
            {
                "seed": _seed_struct(col("own")),
                "score": floor(cosine * _SIMILARITY_SCALE),
            }
        )
    )
    self_seeds = array(_seed_struct(col("module")), _seed_struct(rank=col("rank")))
    unscored = modules.select(
        "*", explode(self_seeds).alias("seed"), lit(0).alias("score")
    )
    candidates = unscored.unionByName(similarities.select(*unscored.columns))
    return checkpoint_to_scratch(
        candidates.withColumn("is_own", equal_null("seed.module", "module"))
    )


def _compute_hit_rates(
    adoptions: DataFrame, candidates: DataFrame, top_k: int
) -> DataFrame:
    """Compute the hit rate at `top_k` for the model and the popularity baseline.

    The hit rate is the share of adopters who adopted at least one recommended module.
    """
    adopters = (
        adoptions.join(candidates, _USER_MODULE_KEY, "left")
        .groupBy(*_USER_KEY)
        .agg(
            F.min("place").alias("place"),
            F.min("baseline_place").alias("baseline_place"),
        )
    )
    n_hits = count_if(col("place") <= top_k)
    n_popularity_hits = count_if(col("baseline_place") <= top_k)
    return adopters.agg(
        count("*").alias("n_adopters"),
        n_hits.alias("n_hits"),
        n_popularity_hits.alias("n_popularity_hits"),
        try_divide(n_hits, count("*")).alias("hit_rate"),
        try_divide(n_popularity_hits, count("*")).alias("popularity_hit_rate"),
    )
