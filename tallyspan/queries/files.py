"""Queries that read, validate and list minute files and CSV snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyspan.operators import discovery, quality, snapshots
from tallyspan.plans import ingest, year
from tallyspan.queries.inputs import AS_OF
from tallyspan.sources import csv_snapshots, minute_files
from tallyspan.sources.tables import read_table, table_path
from tallyspan.spans import Span, find_base_snapshot
from tallyspan.storage.warehouse import Warehouse


def read_minute_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the typed events from all minute files and log the number of corrupt documents."""
    return ingest.read_events(_load_minute_files(spark, tables_dir)).rows


def quarantine_corrupt_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine corrupt documents, store valid events and return the damaged files report."""
    return ingest.compact_files(
        Warehouse.fresh(spark), _load_minute_files(spark, tables_dir)
    )


def compact_minute_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the minute files and return input and output statistics per client and day."""
    warehouse = Warehouse.fresh(spark)
    ingest.compact_files(warehouse, _load_minute_files(spark, tables_dir))
    return ingest.build_compaction_report(
        warehouse, _list_minute_files(spark, tables_dir)
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the JSON fields and types that each client sends, and when they were seen."""
    return quality.detect_schema_drift(
        minute_files.parse_documents(_load_minute_files(spark, tables_dir))
    )


def list_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the clients found under the input root and whether each is registered."""
    return discovery.clients(
        _list_minute_files(spark, tables_dir), read_table(spark, tables_dir, "tenants")
    )


def list_day_folders(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List day folders for the year up to and including `as_of`, and report rejected folders."""
    files = _list_minute_files(spark, tables_dir)
    Warehouse.fresh(spark).save_report(
        "rejected_folders", discovery.rejected_folders(files)
    )
    return discovery.day_folders(files, Span.year_before(as_of).first, as_of)


def list_rejected_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the client subfolders that runs skip because their names are not valid dates."""
    return discovery.rejected_folders(_list_minute_files(spark, tables_dir))


def minute_file_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the minute file coverage and longest gap for each day folder."""
    return discovery.find_minute_gaps(_list_minute_files(spark, tables_dir))


def import_csv_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import all completed CSV snapshots and return their typed rows."""
    warehouse = Warehouse.fresh(spark)
    ingest.import_snapshots(warehouse, table_path(tables_dir, "snapshot_lines"))
    return warehouse.imported_snapshots.read()


def snapshot_catalog(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List the CSV snapshots with their status, and flag the base snapshot for `as_of`."""
    root = table_path(tables_dir, "snapshot_lines")
    base_span = find_base_snapshot(
        csv_snapshots.list_completed_spans(spark, root), as_of
    )
    return snapshots.build_catalog(csv_snapshots.read_lines(spark, root), base_span)


def reconcile_snapshot(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the client-days where the base CSV snapshot for `as_of` differs from the raw files."""
    root = table_path(tables_dir, "snapshot_lines")
    return year.reconcile_csv_snapshot(
        spark, root, table_path(tables_dir, "minute_files"), as_of
    )


def _list_minute_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minute_files.list_files(spark, table_path(tables_dir, "minute_files"))


def _load_minute_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minute_files.read_files_in_range(
        spark, table_path(tables_dir, "minute_files")
    )
