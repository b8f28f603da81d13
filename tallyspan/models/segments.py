"""User segmentation by usage level, using k-means across all clients.

Users with identical feature counts are aggregated into one weighted point, so the model is fitted
on far fewer rows than there are users.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    log1p,
)

from tallyspan.functions.lookback import in_window
from tallyspan.models.outcome import ModelResult
from tallyspan.storage.scratch import checkpoint_to_scratch

N_SEGMENTS = 5
N_STARTS = 3

_COUNT_FEATURES = {
    "n_days": "event_date",
    "n_modules": "module",
    "n_activities": "activity",
}


def segment_users(
    events: DataFrame, as_of: date, days_back: int = 90, n_segments: int = N_SEGMENTS
) -> ModelResult:
    """Return each user's feature counts and `segment`, where 0 is the lowest usage.

    The report contains each segment's centroid and size.
    """
    users = checkpoint_to_scratch(
        events.filter(in_window(as_of, days_back) & col("user_id").isNotNull())
        .groupBy("client", "user_id")
        .agg(
            *(
                count_distinct(column).alias(name)
                for name, column in _COUNT_FEATURES.items()
            )
        )
    )
    segmented = users.withColumn(
        "segment", _nearest_centroid(_fit_centroids(users, n_segments))
    )
    centroids = segmented.groupBy("segment").agg(
        count("*").alias("n_users"),
        *(avg(log1p(name)).alias(f"log_{name}") for name in _COUNT_FEATURES),
    )
    return ModelResult(segmented, centroids)


def _fit_centroids(users: DataFrame, n_segments: int) -> list[list[float]]:
    """Fit k-means with several seeds and return the best fit's centroids, lowest usage first."""
    point = array(*map(log1p, _COUNT_FEATURES))
    points = checkpoint_to_scratch(
        users.groupBy(*_COUNT_FEATURES).count().withColumn("point", point)
    )
    if points.count() <= n_segments:
        return sorted((row.point for row in points.collect()), key=sum)
    # With fewer initialization steps, a small dataset can yield fewer than k initial centroids.
    kmeans = KMeans(
        k=n_segments, initSteps=n_segments, weightCol="count", maxIter=100, tol=5e-3
    )
    vectors = points.withColumn("features", array_to_vector("point"))
    models = [kmeans.setSeed(seed).fit(vectors) for seed in range(N_STARTS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (log1p(name) - value) ** 2 for name, value in zip(_COUNT_FEATURES, centroid)
        )

    distances = array(*map(squared_distance, centroids)).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
