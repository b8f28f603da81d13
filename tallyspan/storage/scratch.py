"""Intermediate data, kept in shared storage so that it survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyspan.settings import preferring
from tallyspan.storage.files import Folder, literal_glob

# Clean up shuffle files once a table is written, since they only waste executor disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspan-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/tallyspan-{uuid4().hex}"


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to scratch storage, truncating the lineage."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


class _StagingFolder(Folder):
    """A scratch folder whose unique name makes it safe to delete."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark))

    def discard(self) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as temporary Parquet files that are deleted when the context exits."""
    folder = _StagingFolder(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, folder.path)
    finally:
        folder.discard()


def saved(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet files that remain in scratch storage, and read them back."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with preferring(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(literal_glob(path))
