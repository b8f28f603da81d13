"""Read a directory tree with millions of small files without listing them all at once.

The driver holds all of a scan's file paths in memory, so directories are read in fixed-size batches.
Each batch is checkpointed to shared storage before the next one is listed.
"""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, substr

from tallyspan.functions.times import to_utc_ntz
from tallyspan.settings import limit_listing_parallelism
from tallyspan.storage.files import Folder, literal_glob
from tallyspan.storage.scratch import checkpoint_to_scratch

FOLDERS_PER_GROUP = 64

_FILE_SCHEMA = "path STRING, arrived_at TIMESTAMP_NTZ, n_bytes BIGINT, content STRING"


class FileTree(Folder):
    """A directory whose files are read as rows of `path`, `arrived_at`, `n_bytes` and `content`."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._spark = spark
        if not self.exists(""):
            raise FileNotFoundError(root)

    def groups(self, subpaths: Sequence[str]) -> Iterator[Sequence[str]]:
        """Split `subpaths` into batches small enough to list at once."""
        return batched(subpaths, FOLDERS_PER_GROUP)

    def read(self, subpaths: Sequence[str], columns: Sequence[str]) -> DataFrame:
        """Read `columns` for all files at or under `subpaths`, batching as needed."""
        if len(subpaths) <= FOLDERS_PER_GROUP:
            return self.read_group(subpaths).select(*columns)
        n_tasks = self._spark.sparkContext.defaultParallelism
        batch_dfs = (
            self.read_group(batch).select(*columns) for batch in self.groups(subpaths)
        )
        return reduce(
            DataFrame.union,
            (checkpoint_to_scratch(df.coalesce(n_tasks)) for df in batch_dfs),
        )

    def read_group(
        self, subpaths: Sequence[str], since: datetime | None = None
    ) -> DataFrame:
        """Read the files at or under one batch of `subpaths`, loading content only if it is used.

        Spark's scan skips empty and hidden files, so they are added with empty content. Files
        that arrived before `since` may be omitted.
        """
        if not subpaths:
            return self._spark.createDataFrame([], _FILE_SCHEMA).limit(0)
        with limit_listing_parallelism(self._spark):
            paths = [literal_glob(f"{self.path}/{subpath}") for subpath in subpaths]
            scan = self._spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        scan = scan.withColumn("path", substr("path", lit(len(self.path) + 2)))
        skipped_files = self._files_beyond(
            subpaths, {path for (path,) in scan.select("path").collect()}
        )
        if since:
            scan = scan.filter(col("modificationTime") >= since.replace(tzinfo=UTC))
        files = scan.select(
            "path",
            to_utc_ntz(col("modificationTime")).alias("arrived_at"),
            col("length").alias("n_bytes"),
            make_valid_utf8(col("content").cast("string")).alias("content"),
        )
        if skipped_files:
            files = files.union(
                self._spark.createDataFrame(skipped_files, _FILE_SCHEMA)
            )
        return files

    def _files_beyond(
        self, subpaths: Sequence[str], scanned_paths: set[str]
    ) -> list[tuple]:
        entries = chain(
            *(
                self.glob(f"{literal_glob(subpath)}/*") or [subpath]
                for subpath in subpaths
            )
        )
        candidates = (
            file
            for entry in entries
            if entry not in scanned_paths
            for file in self.walk(entry)
        )
        return [(*file, "") for file in candidates if file[0] not in scanned_paths]
