"""Backfill by replaying a stored table, unchanged, through a streaming job in several batches."""

from collections.abc import Callable, Iterator
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyspan.functions.times import utc_literal
from tallyspan.streaming.runner import read_landing, run_available

# Small row groups let many tasks read one landing file in parallel, avoiding a shuffle.
_LANDED_FILES = {"compression": "zstd", "parquet.block.size": str(8 << 20)}


def replay(
    spark: SparkSession,
    path: str,
    schema: str,
    job: Callable[[DataFrame], DataStreamWriter],
    landing: str,
    n_periods: int = 3,
    files_per_batch: int | None = None,
) -> None:
    """Run `job` over the Parquet table at `path`.

    Rows are copied to `landing` in `n_periods` arrival-time intervals, and `job` resumes from its
    checkpoint after each. If `files_per_batch` is set, stream directly from `path` instead.
    """
    if files_per_batch:
        run_available(spark, job(read_landing(spark, path, schema, files_per_batch)))
        return
    for period_df in _split_by_arrival_time(
        spark.read.schema(schema).parquet(path), n_periods
    ):
        period_df.write.options(**_LANDED_FILES).parquet(landing, "append")
        run_available(spark, job(read_landing(spark, landing, schema)))


def _split_by_arrival_time(df: DataFrame, n_periods: int) -> Iterator[DataFrame]:
    arrived_at = col("arrived_at")
    min_ts, max_ts = df.agg(F.min(arrived_at), F.max(arrived_at)).first()
    if min_ts is None:
        return
    interval = (max_ts - min_ts) // n_periods + timedelta(microseconds=1)
    for start, end in pairwise(
        utc_literal(min_ts + n * interval) for n in range(n_periods + 1)
    ):
        yield df.filter((arrived_at >= start) & (arrived_at < end))
