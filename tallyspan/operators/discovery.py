"""File and folder discovery under the input root. Uses only paths, never file contents."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from tallyspan.functions.lookback import Windows, event_age_days, validate_windows
from tallyspan.sources.minute_files import event_files, path_segment, with_path_columns

MINUTES_PER_DAY = 1440


def clients(files: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return each top-level folder's file counts, event date range and client registration status."""
    event_date = when(col("is_event_file"), col("event_date"))
    folders = (
        with_path_columns(files.filter(col("path").rlike("^[^/]+/")))
        .groupBy("client")
        .agg(
            count("*").alias("n_files"),
            count_if("is_event_file").alias("n_event_files"),
            F.min(event_date).alias("first_date"),
            F.max(event_date).alias("last_date"),
        )
    )
    registry = tenants.select("client", lit(True).alias("registered"))
    return folders.join(registry, "client", "left").fillna({"registered": False})


def day_folders(files: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the event file count and latest arrival per client and day in the inclusive range."""
    return (
        _filter_subfolder_files(files)
        .filter(col("event_date").between(start_date, end_date))
        .groupBy("client", "event_date")
        .agg(
            count_if("is_event_file").alias("n_files"),
            F.max(when(col("is_event_file"), col("arrived_at"))).alias("last_arrival"),
        )
    )


def flag_windows_with_days(
    folders: DataFrame, as_of: date, windows: Windows
) -> DataFrame:
    """Flag whether each client has a day folder from each window's start through `as_of` inclusive."""
    age = event_age_days(as_of)
    ages = folders.groupBy("client").agg(F.min(when(age >= 0, age)).alias("age"))
    has_days = coalesce(col("age") <= col("days_back"), lit(False))
    return ages.withColumn(
        "days_back", explode(lit(list(validate_windows(windows))))
    ).select("client", "days_back", has_days.alias("has_days"))


def rejected_folders(files: DataFrame) -> DataFrame:
    """Count the skipped files in each client subfolder whose name is not a valid date."""
    return (
        _filter_subfolder_files(files)
        .filter(col("event_date").isNull())
        .groupBy("client", path_segment(2).alias("folder"))
        .agg(count("*").alias("n_files"))
    )


def find_minute_gaps(files: DataFrame) -> DataFrame:
    """Count the minutes with files per day folder and find the longest gap (earliest on ties)."""
    file_name = path_segment(3)
    minute = substring(file_name, 1, 2).cast("int") * 60 + substring(
        file_name, 4, 2
    ).cast("int")
    minutes = (
        event_files(files)
        .filter(file_name.rlike(r"^(?:[01]\d|2[0-3])-[0-5]\d"))
        .groupBy("client", "event_date", minute.alias("minute"))
        .agg(count("*").alias("n_files"))
    )
    day_window = Window.partitionBy("client", "event_date").orderBy("minute")
    gaps = minutes.withColumn("start", lag("minute", 1, -1).over(day_window) + 1)
    gap_length = col("minute") - col("start")
    days = gaps.groupBy("client", "event_date").agg(
        count("*").cast("int").alias("n_minutes"),
        count_if(col("n_files") > 1).cast("int").alias("n_shared_minutes"),
        F.max(gap_length).alias("inner_gap"),
        min_by("start", struct(-gap_length, "start")).alias("inner_start"),
        (F.max("minute") + 1).alias("final_start"),
    )
    inner_gap = col("inner_gap")
    final_gap = MINUTES_PER_DAY - col("final_start")
    gap_start = when(final_gap > inner_gap, col("final_start")).when(
        inner_gap > 0, col("inner_start")
    )
    return days.select(
        "client",
        "event_date",
        "n_minutes",
        "n_shared_minutes",
        greatest(inner_gap, final_gap).alias("longest_gap"),
        gap_start.alias("gap_start"),
    )


def _filter_subfolder_files(files: DataFrame) -> DataFrame:
    return with_path_columns(files.filter(col("path").rlike("^[^/]+/[^/]*/")))
