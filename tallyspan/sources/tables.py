"""Typed input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallyspan import schemas

TABLE_SCHEMAS = {
    "usage_events": schemas.DELIVERY,
    "minute_files": schemas.MINUTE_FILE,
    "file_changes": "change_id BIGINT, path STRING, changed_at TIMESTAMP_NTZ, content STRING",
    "snapshot_lines": "path STRING, line_no BIGINT, line STRING",
    "tenants": "client STRING, tz STRING",
    "stat_requests": (
        "request_id BIGINT, client STRING, account_id BIGINT, as_of DATE, days_back INT"
    ),
    "erasure_requests": (
        "request_id BIGINT, client STRING, user_id BIGINT, requested_at TIMESTAMP_NTZ"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of the table `name`."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table `name` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def is_packed(root: str) -> bool:
    """Return whether `root` is a Parquet table of packed files rather than a raw file tree."""
    return root.rstrip("/").endswith(".parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` for expensive parsing if it has too few partitions to saturate all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() <= n_cores else df
