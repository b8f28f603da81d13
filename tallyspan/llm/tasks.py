"""Helpers for running NumPy and Arrow code on size-bounded batches of text in Spark tasks."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspan.llm.ragged import iter_batch_slices
from tallyspan.storage.files import Folder
from tallyspan.storage.scratch import new_scratch_path

PIECE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def sanitize_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def text_hash() -> Column:
    """Hash `text` as an extra join key to distinguish rows with a duplicate or null `doc_id`."""
    return xxhash64("text").alias("text_hash")


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def pieces(batches: Batches, max_bytes: int = PIECE_BYTES) -> Batches:
    """Split `batches` on row boundaries into chunks with up to roughly `max_bytes` of `text`."""
    for batch in batches:
        text_index = batch.schema.get_field_index("text")
        for rows in iter_batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[rows].set_column(
                text_index, "text", batch["text"][rows].cast(pa.string())
            )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield column lists in `schema` order."""
    _ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        _release_memory()
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.StringArray], Sequence],
    schema: str,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    max_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Return `keep_cols` plus the `schema` columns that `func` computes from each row's text."""

    def process(batches: Batches) -> Iterator[list]:
        for chunk in pieces(batches, max_bytes):
            yield [*chunk.columns[:-1], *func(chunk["text"])]

    keep_ddl = docs.select(*keep_cols).schema.toNullable().toDDL()
    return map_batches(
        docs.select(*keep_cols, sanitize_text()), process, f"{keep_ddl}, {schema}"
    )


def _release_memory() -> None:
    """Release memory that a reused Python worker's allocators still hold from earlier tasks."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including executors added later."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _sources(resources.files(package), package):
            archive.writestr(name, source)
    folder = Folder(spark, new_scratch_path(spark))
    name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.create(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")
    _contexts_with_library.add(spark.sparkContext)


def _sources(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
