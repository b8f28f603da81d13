"""Queries that run the daily job and its individual steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyspan.functions.lookback import days_before
from tallyspan.operators import fields
from tallyspan.plans import daily, deliveries, incremental, results, views, year
from tallyspan.queries.inputs import AS_OF, usage_events
from tallyspan.schemas import EVENT_COLUMNS
from tallyspan.sources.tables import read_table, table_path
from tallyspan.storage import csv_export
from tallyspan.storage.scratch import new_scratch_path
from tallyspan.storage.warehouse import Warehouse


def daily_run(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run the daily job from the latest completed CSV snapshot and return its results."""
    input_root = table_path(tables_dir, "minute_files")
    csv_root = table_path(tables_dir, "snapshot_lines")
    return daily.run_daily(
        Warehouse.fresh(spark), input_root, as_of, csv_root=csv_root
    ).results


def daily_run_cold_start(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the daily job from raw minute files, with no prior snapshot, and return its results."""
    input_root = table_path(tables_dir, "minute_files")
    return daily.run_daily(Warehouse.fresh(spark), input_root, as_of).results


def daily_run_local_time(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the daily job with event dates and the run date in each client's time zone."""
    return daily.run_daily_local(
        Warehouse.fresh(spark),
        table_path(tables_dir, "minute_files"),
        read_table(spark, tables_dir, "tenants"),
        incremental.get_run_cutoff(as_of),
    )


def daily_run_incremental(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the incremental job for two consecutive days and return the second run's results.

    The second run reads only persisted state and newly arrived events.
    """
    warehouse = Warehouse.fresh(spark)
    events = usage_events(spark, tables_dir)
    incremental.run_incremental(warehouse, events, days_before(as_of, 1))
    return incremental.run_incremental(warehouse, events, as_of)


def rebuild_year(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild the snapshot from the day folders and return its events with the snapshot name."""
    snapshot = year.rebuild_year(
        Warehouse.fresh(spark), table_path(tables_dir, "minute_files"), as_of
    )
    return snapshot.events.select(
        lit(snapshot.span.name).alias("snapshot"), *EVENT_COLUMNS
    )


def roll_year_forward(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll the latest CSV snapshot forward to `as_of` and return its events with their origin."""
    input_root = table_path(tables_dir, "minute_files")
    csv_root = table_path(tables_dir, "snapshot_lines")
    snapshot = year.roll_forward(Warehouse.fresh(spark), input_root, as_of, csv_root)
    return snapshot.with_origin().select(*EVENT_COLUMNS, "origin")


def year_field_breakdown(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count events and users per value of each extra JSON field in the rolling-year snapshot."""
    snapshot = year.rebuild_year(
        Warehouse.fresh(spark), table_path(tables_dir, "minute_files"), as_of
    )
    views.register_events(snapshot.events)
    return fields.compute_field_breakdown(snapshot.events)


def analyze_all_clients(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish and return all measures of the typed events for every client and window."""
    return results.publish_measures(
        Warehouse.fresh(spark), usage_events(spark, tables_dir), as_of
    )


def single_day_usage(
    spark: SparkSession, tables_dir: str, day: date = date(2024, 10, 29)
) -> DataFrame:
    """Compute the measures for a single day of minute files."""
    return daily.compute_single_day_usage(
        spark, table_path(tables_dir, "minute_files"), day
    )


def catch_up_missed_runs(
    spark: SparkSession,
    tables_dir: str,
    first_run: date = date(2024, 11, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Backfill the results for every run date missed during an outage."""
    events = usage_events(spark, tables_dir)
    return results.catch_up(Warehouse.fresh(spark), events, first_run, as_of)


def export_results_csv(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export the measures to CSV, then read back and summarize the output folders."""
    warehouse = Warehouse.fresh(spark)
    published = results.publish_measures(
        warehouse, usage_events(spark, tables_dir), as_of
    )
    csv_export.export_results(published, warehouse.export_root, lambda client: as_of)
    return csv_export.summarize_exported_folders(spark, warehouse.export_root, as_of)


def deliver_as_written_reports(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export each client's legacy reports from the minute files and return each report's status."""
    input_root = table_path(tables_dir, "minute_files")
    output_root = new_scratch_path(spark)
    return deliveries.export_legacy_reports(spark, input_root, output_root, as_of)
