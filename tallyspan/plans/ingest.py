"""Ingestion jobs that read raw files once and store them as typed tables."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    substring_index,
    trunc,
    when,
)

from tallyspan.operators.quality import damaged_files
from tallyspan.schemas import EVENT_COLUMNS
from tallyspan.sources import csv_snapshots, minute_files
from tallyspan.sources.file_tree import FileTree
from tallyspan.sources.minute_files import (
    event_files,
    filter_valid_events,
    parse_documents,
)
from tallyspan.storage.files import Folder
from tallyspan.storage.scratch import saved, staged
from tallyspan.storage.updates import insert_missing, replace_client_days
from tallyspan.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_CLIENT_DAY_KEY = ["client", "event_date"]


@dataclass(frozen=True)
class ParseResult:
    """The result of one parsing pass: the valid `rows` and the number of rejected records."""

    rows: DataFrame
    n_rejected: int


@contextmanager
def parsed_events(warehouse: Warehouse, files: DataFrame) -> Iterator[ParseResult]:
    """Yield minute-file events, readable within the context, and quarantine corrupt documents."""
    with staged(_read_documents(files).drop("further_fields")) as documents:
        yield ParseResult(
            filter_valid_events(documents),
            quarantine(warehouse, documents.filter("is_corrupt")),
        )


def read_events(files: DataFrame) -> ParseResult:
    """Parse minute files into events in one pass and log the number of corrupt documents."""
    documents = saved(
        parse_documents(files).select("path", *EVENT_COLUMNS, "is_corrupt")
    )
    n_corrupt = documents.filter("is_corrupt").count()
    log.log(
        logging.WARNING if n_corrupt else logging.INFO,
        "%d corrupt documents",
        n_corrupt,
    )
    return ParseResult(filter_valid_events(documents).drop("is_corrupt"), n_corrupt)


def pack_files(
    warehouse: Warehouse, input_root: str, start_date: date = date.min
) -> None:
    """Append new files from day folders on or after `start_date` to the packed table, unparsed.

    Any job can use that table as its input root to avoid listing and opening individual files.
    The table also tracks which files were ingested, so an interrupted run is safe to retry.
    """
    spark = warehouse.spark
    packed_path = warehouse.packed_files
    tree = FileTree(spark, input_root)
    if not Folder(spark, packed_path).exists(""):
        tree.read_group([]).drop("n_bytes").write.parquet(packed_path)
    for folders in tree.groups(
        minute_files.list_day_folders_in_range(tree, start_date)
    ):
        in_range = col("path").between(
            min(folders), max(f"{folder}0" for folder in folders)
        )
        ingested_paths = (
            minute_files.list_files(spark, packed_path).select("path").filter(in_range)
        )
        new_files = tree.read_group(folders).join(ingested_paths, "path", "left_anti")
        folder = substring_index("path", "/", 2)
        if earliest_arrivals := dict(
            new_files.groupBy(folder).agg(F.min("arrived_at")).collect()
        ):
            recent_files = tree.read_group(
                list(earliest_arrivals), min(earliest_arrivals.values())
            ).drop("n_bytes")
            files = recent_files.join(ingested_paths, "path", "left_anti").hint(
                "rebalance"
            )
            files.sortWithinPartitions("arrived_at").write.parquet(
                packed_path, "append"
            )


@contextmanager
def parsed_snapshots(lines: DataFrame) -> Iterator[ParseResult]:
    """Yield CSV snapshot rows, readable within the context, and drop malformed lines."""
    with staged(csv_snapshots.parse_lines(lines)) as parsed:
        n_malformed = parsed.filter("is_malformed").count()
        if n_malformed:
            log.warning("dropped %d malformed snapshot lines", n_malformed)
        yield ParseResult(csv_snapshots.filter_valid_rows(parsed), n_malformed)


def compact_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the client-day partitions covered by `files` in the compacted event store.

    Valid events from damaged files are stored as usual, and corrupt documents go to the
    quarantine table. Returns the damaged files report.
    """
    with staged(_read_documents(files)) as documents:
        quarantine(warehouse, documents.filter("is_corrupt"))
        replace_client_days(
            warehouse.compacted_events,
            filter_valid_events(documents),
            event_files(files),
        )
        return warehouse.save_report("damaged_files", damaged_files(documents))


def build_compaction_report(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return compaction input and output statistics per client and day in the `files` listing."""
    input_stats = (
        event_files(files)
        .groupBy(*_CLIENT_DAY_KEY)
        .agg(count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
    )
    store = warehouse.compacted_events
    output_stats = (
        store.read(store.partitions_of(event_files(files)))
        .groupBy(*_CLIENT_DAY_KEY)
        .agg(count("*").alias("n_events"), count_distinct("user_id").alias("n_users"))
    )
    corrupt_counts = (
        warehouse.quarantine.read()
        .groupBy(*_CLIENT_DAY_KEY)
        .agg(count("*").alias("n_corrupt"))
    )
    return (
        input_stats.join(corrupt_counts, _CLIENT_DAY_KEY, "left")
        .join(output_stats, _CLIENT_DAY_KEY, "left")
        .fillna(0)
    )


def import_snapshots(warehouse: Warehouse, csv_root: str) -> int:
    """Import the completed CSV snapshots and return the number of malformed lines dropped."""
    spans = csv_snapshots.list_completed_spans(warehouse.spark, csv_root)
    with parsed_snapshots(
        csv_snapshots.read_lines(warehouse.spark, csv_root, spans)
    ) as parsed:
        warehouse.imported_snapshots.replace(parsed.rows, [span.name for span in spans])
        return parsed.n_rejected


def quarantine(warehouse: Warehouse, corrupt_documents: DataFrame) -> int:
    """Quarantine `corrupt_documents`, skipping those already stored, and return the input count."""
    n_corrupt = corrupt_documents.count()
    if n_corrupt:
        log.warning("set %d corrupt documents aside", n_corrupt)
        month = trunc("event_date", "month")
        insert_missing(
            warehouse.quarantine, corrupt_documents.withColumn("month", month)
        )
    return n_corrupt


def _read_documents(files: DataFrame) -> DataFrame:
    """Parse the documents in `files`, keeping the raw text only for corrupt ones."""
    corrupt_text = when(col("is_corrupt"), col("document"))
    return parse_documents(files).withColumn("document", corrupt_text)
