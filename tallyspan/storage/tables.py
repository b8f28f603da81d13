"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder, `data/write=<id>/`, and is committed by publishing a small
versioned manifest that lists the table's current folders. Files are never modified or deleted,
so an interrupted job leaves the last version intact, a job can read the table it is rewriting,
and a DataFrame stays pinned to the version it was read from. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import chain
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from tallyspan.joins import join_null_safe
from tallyspan.settings import (
    SMALL_PARTITIONS_CONF,
    limit_listing_parallelism,
    preferring,
)
from tallyspan.storage.files import Folder, literal_glob

Partitions = Iterable[date | str]
FolderKeys = Iterable[tuple[date, str]]
Metadata = Mapping[str, int | str]
RejectHandler = Callable[[DataFrame], None]

MAX_PIECES = 64

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Manifest:
    """A table version: the folders of each partition and the commit metadata (`notes`)."""

    version: int = 0
    partitions: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, int | str] = field(default_factory=dict)

    @classmethod
    def latest(cls, versions: Folder) -> "Manifest":
        """Load the latest manifest without listing all versions; empty if none exists yet."""
        version, step = 0, 1
        while step:
            if versions.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return (
            cls(**json.loads(versions.read_text(_manifest_name(version))))
            if version
            else cls()
        )


class Table:
    """A versioned Parquet table stored under `root`.

    A partition is a value of the first `partition_by` column, usually a date; an unpartitioned
    table has a single one. A second column splits each partition into folders that can be replaced
    independently. Files are sorted by `sort_by`, so filters on those columns skip Parquet pages.
    Tables with a common `data_root` can share folders. A write's `metadata` is committed
    atomically with its rows, which lets a job track its progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        data_root: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self._versions = Folder(spark, f"{root}/versions")
        self._data = Folder(spark, data_root or f"{root}/data")

    def manifest(self) -> Manifest:
        """Load the current manifest."""
        return Manifest.latest(self._versions)

    def partitions(self) -> list[str]:
        """Return the committed partition values in ascending order."""
        return sorted(self.manifest().partitions)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`; they are dates, so cardinality is low."""
        values = df.select(col(self.partition_by[0]).cast("string")).distinct()
        return sorted(value for (value,) in values.collect())

    def folders(self, partitions: Partitions | None = None) -> list[str]:
        """Return the current folder paths for `partitions` (all partitions by default)."""
        stored = self.manifest().partitions
        selected = (
            stored if partitions is None else {str(value) for value in partitions}
        )
        return [
            f"{self._data.path}/{name}"
            for value in selected
            for name in stored.get(value, [])
        ]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current rows, pruning unrequested partitions before file listing."""
        return self._scan(self.folders(partitions))

    def read_folders(self, keys: FolderKeys) -> DataFrame:
        """Read the current rows for the given pairs of `partition_by` values."""
        names, _ = _split_folders_by_keys(self.manifest(), keys)
        return self._scan([f"{self._data.path}/{name}" for name in names])

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(f"{self.schema}, write STRING")
        with limit_listing_parallelism(self.spark):
            df = reader.option("basePath", self._data.path).parquet(
                *map(literal_glob, folders)
            )
        if "client" in self.partition_by:
            df = df.fillna(
                {"client": ""}
            )  # Partition paths encode empty strings and nulls alike.
        return df.select(*self.columns)

    def missing(
        self, df: DataFrame, join_keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Anti-join `df` against its target folders on `join_keys` (all columns by default)."""
        if not self.partitions():
            return df
        join_keys = join_keys or self.columns
        if self.partition_by[1:] == ("client",):
            existing = self.read_folders(
                df.select(*self.partition_by).distinct().collect()
            )
        else:
            existing = self.read(self.partitions_of(df))
        return join_null_safe(df, existing.select(*join_keys), join_keys, "left_anti")

    def append(
        self,
        df: DataFrame,
        metadata: Metadata | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        is_clustered: bool = False,
    ) -> None:
        """Append `df`, then use `merge` to compact partitions with more than `MAX_PIECES` writes.

        Set `is_clustered` to skip the shuffle when each partition's rows are already in few tasks.
        """
        current = self.manifest()
        updated = {
            value: current.partitions.get(value, []) + names
            for value, names in self._write(df, is_clustered).items()
        }
        self._publish(current, current.partitions | updated, metadata)
        if fragmented := [
            value
            for value, names in updated.items()
            if _count_writes(names) > MAX_PIECES
        ]:
            self.replace(merge(self.read(fragmented)))

    def replace(self, df: DataFrame, partitions: Partitions = ()) -> None:
        """Overwrite the partitions present in `df`, and drop any others listed in `partitions`."""
        current = self.manifest()
        self._publish(
            current, _exclude_partitions(current, partitions) | self._write(df)
        )

    def replace_folders(self, df: DataFrame, keys_to_drop: FolderKeys) -> None:
        """Drop the folders for the given pairs of `partition_by` values, and append `df`."""
        current = self.manifest()
        _, retained = _split_folders_by_keys(current, keys_to_drop)
        self._publish(
            current, _group_by_partition(chain(retained, *self._write(df).values()))
        )

    def put(
        self, partition: date | str, df: DataFrame, metadata: Metadata | None = None
    ) -> None:
        """Overwrite one partition, recording it in the manifest even if `df` is empty."""
        current = self.manifest()
        written = self._write(df, is_clustered=len(self.partition_by) == 1)
        self._publish(
            current, current.partitions | {str(partition): []} | written, metadata
        )

    def overwrite(self, df: DataFrame, metadata: Metadata | None = None) -> None:
        """Overwrite the whole table."""
        current = self.manifest()
        self._publish(current, self._write(df), metadata)

    def derive(
        self,
        source: "Table",
        partitions: Partitions,
        df: DataFrame,
        on_rejects: RejectHandler,
    ) -> None:
        """Overwrite the table with a shallow clone of `source`'s `partitions`, plus those in `df`.

        Rows with a null partition value are written in the same pass but not committed. Their
        `reject` struct is passed to `on_rejects` before the commit.
        """
        if source._data.path != self._data.path:
            raise ValueError("only tables with a common data root can share folders")
        current = self.manifest()
        source_folders = source.manifest().partitions
        written = self._write(df, further_columns=["reject"])
        for name in written.pop(_NULL_PARTITION_VALUE, []):
            reader = self.spark.read.schema(df.select("reject").schema)
            on_rejects(
                reader.parquet(literal_glob(f"{self._data.path}/{name}")).select(
                    "reject.*"
                )
            )
        self._publish(
            current,
            {str(value): source_folders[str(value)] for value in partitions} | written,
        )

    def drop(self, partitions: Partitions) -> None:
        """Drop the given partitions, leaving the others unchanged."""
        current = self.manifest()
        self._publish(current, _exclude_partitions(current, partitions))

    def _write(
        self,
        df: DataFrame,
        is_clustered: bool = False,
        further_columns: Sequence[str] = (),
    ) -> dict[str, list[str]]:
        """Write uncommitted data files and return their folders grouped by partition."""
        write_dir, conf = f"write={uuid4().hex}", {}
        output = df.select(*self.columns, *further_columns)
        if self.partition_by and not is_clustered:
            output = _cluster_by_partition(output, self.partition_by)
            conf = SMALL_PARTITIONS_CONF
        if self.sort_by:
            output = output.sortWithinPartitions(*self.partition_by, *self.sort_by)
        with preferring(df.sparkSession, conf):
            output.write.partitionBy(*self.partition_by).parquet(
                f"{self._data.path}/{write_dir}"
            )
        pattern = "/".join(
            [write_dir, *(f"{column}=*" for column in self.partition_by)]
        )
        return _group_by_partition(self._data.glob(pattern))

    def _publish(
        self,
        current: Manifest,
        partitions: dict[str, list[str]],
        metadata: Metadata | None = None,
    ) -> None:
        """Commit the next manifest version, unless nothing has changed."""
        updated = Manifest(
            current.version + 1, partitions, {**current.notes, **(metadata or {})}
        )
        if (updated.partitions, updated.notes) == (current.partitions, current.notes):
            return
        temp_name = f"{uuid4().hex}.draft"
        self._versions.create_text(temp_name, json.dumps(asdict(updated)))
        self._versions.move(temp_name, _manifest_name(updated.version))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, whose upsert cost scales with the input size.

    Upserted rows are appended, then merged with existing rows of the same key at read time.
    `combine` maps each value column to its aggregate function; all other columns form the key.
    """

    table: Table
    combine: Mapping[str, Callable[[str], Column]]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current merged row for each key."""
        return self.combined(self.table.read(partitions))

    def combined(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` to one row per key."""
        key_columns = [name for name in self.table.columns if name not in self.combine]
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in self.combine.items()
        ]
        return df.groupBy(*key_columns).agg(*agg_exprs).select(*self.table.columns)

    def upsert(self, df: DataFrame, metadata: Metadata | None = None) -> None:
        """Merge `df` into existing rows with matching keys, and insert rows with new keys."""
        self.table.append(df, metadata, merge=self.combined)


def _cluster_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle each partition's rows into as few tasks (and output files) as their size allows."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *partition_by)
    return df.repartitionByRange(*partition_by, xxhash64(*df.columns))


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )


def _split_folders_by_keys(
    manifest: Manifest, keys: FolderKeys
) -> tuple[list[str], list[str]]:
    """Split the manifest's folders into those that match `keys` and those that do not."""
    target_keys = {
        (str(first), second or _NULL_PARTITION_VALUE) for first, second in keys
    }
    matched, unmatched = [], []
    for name in chain(*manifest.partitions.values()):
        (matched if _parse_partition_values(name) in target_keys else unmatched).append(
            name
        )
    return matched, unmatched


def _group_by_partition(folders: Iterable[str]) -> dict[str, list[str]]:
    partitions: dict[str, list[str]] = {}
    for folder in folders:
        partitions.setdefault("".join(_parse_partition_values(folder)[:1]), []).append(
            folder
        )
    return partitions


def _count_writes(folders: Iterable[str]) -> int:
    return len({folder.partition("/")[0] for folder in folders})


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _exclude_partitions(
    manifest: Manifest, partitions: Partitions
) -> dict[str, list[str]]:
    excluded = {str(value) for value in partitions}
    return {
        value: names
        for value, names in manifest.partitions.items()
        if value not in excluded
    }
