"""Export the three legacy-format reports directly from the minute files."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, lit, when

from tallyspan.functions.lookback import (
    DEFAULT_WINDOWS,
    Windows,
    validate_windows,
    days_before,
)
from tallyspan.operators import discovery, legacy_reports
from tallyspan.schemas import USAGE_KEY
from tallyspan.sources.minute_files import (
    read_files_in_range,
    list_folders,
    parse_events,
)
from tallyspan.storage.csv_export import export_reports, read_exported
from tallyspan.storage.scratch import staged

log = logging.getLogger(__name__)

_REPORTS = {
    "activities": legacy_reports.activity_list,
    "modules": legacy_reports.module_counts,
    "uniques": legacy_reports.user_list,
}


def check_window_coverage(
    spark: SparkSession, input_root: str, as_of: date, windows: Windows
) -> DataFrame:
    """Return whether each client has a day folder in each window, and warn where it has none."""
    coverage = discovery.flag_windows_with_days(
        list_folders(spark, input_root), as_of, windows
    )
    for client, days_back, _ in sorted(coverage.filter(~col("has_days")).collect()):
        start_date = days_before(as_of, days_back)
        log.warning(
            "client %r has no day folder from %s through %s", client, start_date, as_of
        )
    return coverage


def export_legacy_reports(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    as_of: date,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Write one CSV file per client, report and window, and return an export summary.

    The summary is built by reading the files back. Its `status` is `written`, `empty`, or `no_days`
    if the window has no day folders. A rerun overwrites only this run date's folders.
    """
    windows = validate_windows(windows)
    coverage = check_window_coverage(spark, input_root, as_of, windows)
    start_date = days_before(as_of, windows[-1] - 1)
    end_date = days_before(as_of, 1)
    events = parse_events(read_files_in_range(spark, input_root, start_date, end_date))
    with staged(
        events.groupBy(*USAGE_KEY).agg(F.max("event_date").alias("event_date"))
    ) as latest:
        reports = {
            name: build_report(latest, as_of, windows)
            for name, build_report in _REPORTS.items()
        }
        labelled_reports = [
            report.withColumns({"as_of": lit(as_of), "measure": lit(name)})
            for name, report in reports.items()
        ]
        export_reports(labelled_reports, output_root, lambda client: as_of)

    def read_export_stats(measure: str) -> DataFrame:
        schema = reports[measure].drop("client", "days_back").schema
        return (
            read_exported(
                spark, output_root, as_of, measure, schema.toNullable().toDDL()
            )
            .groupBy(*join_keys)
            .agg(count("*").alias("n_rows"), F.sum(schema.names[0]).alias("total"))
        )

    join_keys = ["client", "measure", "days_back"]
    is_written = col("n_rows") > 0
    status = (
        when(is_written, "written").when(col("has_days"), "empty").otherwise("no_days")
    )
    folder = concat_ws("/", "client", lit(f"results/{as_of}"), "measure", "days_back")
    return (
        coverage.withColumn("measure", explode(lit(list(_REPORTS))))
        .join(
            reduce(DataFrame.union, map(read_export_stats, _REPORTS)), join_keys, "left"
        )
        .fillna(0, ["n_rows", "total"])
        .withColumns({"status": status, "folder": when(is_written, folder)})
        .select(*join_keys, "status", "folder", "n_rows", "total")
    )
