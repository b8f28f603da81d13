"""Reader options and Spark session defaults that never override user configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# By default, a file stream skips files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
# Per-file overhead dominates small writes to many date partitions, so parallelize across cores.
SMALL_PARTITIONS_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel file listing to one task per core instead of one per directory."""
    n_cores = str(spark.sparkContext.defaultParallelism)
    return preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores}
    )
