"""Readers for legacy yearly CSV snapshots.

A snapshot is a top-level directory named `<from>-<to>` and is complete once it contains `_SUCCESS`.
Each `.csv` file directly under it starts with a header. A data line is valid if it has exactly
eight fields, a non-null client and a valid `to_date`; otherwise it is malformed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, lit, substr, substring, substring_index

from tallyspan.functions.evaluation import evaluate_once
from tallyspan.functions.json_values import parse_id
from tallyspan.functions.times import parse_day, parse_instant
from tallyspan.sources.tables import TABLE_SCHEMAS, is_packed, repartition_if_small
from tallyspan.spans import NAME_GLOB, Span
from tallyspan.storage.files import Folder, literal_glob

# Snapshot CSV columns, in file order.
CSV_FIELDS = (
    "account_id",
    "activity",
    "module",
    "ts",
    "user_id",
    "date",
    "client",
    "to_date",
)

_LINE_SCHEMA = ", ".join(f"{name} STRING" for name in (*CSV_FIELDS, "unparsed"))
# Backslashes only escape quotes, so disable backslash escaping by using a Unicode noncharacter.
_CSV_OPTIONS = {
    "columnNameOfCorruptRecord": "unparsed",
    "charToEscapeQuoteEscaping": "\uffff",
}


def read_lines(
    spark: SparkSession, root: str, spans: Sequence[Span] | None = None
) -> DataFrame:
    """Read the lines of all snapshots, or only `spans`, returning at least one row per file.

    `root` is a directory tree (only the requested snapshots are listed) or a Parquet table of its
    lines. The output columns are `path`, `snapshot`, `file`, `is_csv`, `after_header` and `line`.
    """
    if spans is None:
        return _read_matching_lines(spark, root, [f"{NAME_GLOB}/*"])
    lines = _read_matching_lines(spark, root, [f"{span.name}/*" for span in spans])
    path_filters = (col("path").startswith(f"{span.name}/") for span in spans)
    return lines.filter(reduce(or_, path_filters, lit(False)))


def list_completed_spans(spark: SparkSession, root: str) -> list[Span]:
    """Return the spans of completed snapshots without listing their CSV files.

    Daily runs produce at most one snapshot per day.
    """
    lines = _read_matching_lines(spark, root, [f"{NAME_GLOB}/_SUCCESS"])
    markers = lines.filter(
        col("path").endswith("/_SUCCESS") & ~col("file").contains("/")
    )
    completed_snapshots = markers.select("snapshot").distinct()
    return [Span.from_name(name) for (name,) in completed_snapshots.collect()]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed columns and an `is_malformed` flag."""
    data_lines = lines.filter(col("is_csv") & col("after_header"))
    parsed = repartition_if_small(data_lines.select("snapshot", "line")).select(
        "snapshot",
        evaluate_once(from_csv("line", lit(_LINE_SCHEMA), _CSV_OPTIONS)).alias(
            "fields"
        ),
    )
    fields = col("fields")
    event_date = parse_day(fields["to_date"])
    is_malformed = (
        fields["unparsed"].isNotNull() | fields["client"].isNull() | event_date.isNull()
    )
    return parsed.select(
        "snapshot",
        fields["client"].alias("client"),
        event_date.alias("event_date"),
        parse_id(fields["account_id"]).alias("account_id"),
        parse_id(fields["user_id"]).alias("user_id"),
        fields["module"].alias("module"),
        fields["activity"].alias("activity"),
        parse_instant(fields["ts"]).alias("ts"),
        is_malformed.alias("is_malformed"),
    )


def filter_valid_rows(parsed_lines: DataFrame) -> DataFrame:
    """Filter out malformed lines and drop the `is_malformed` flag."""
    return parsed_lines.filter(~col("is_malformed")).drop("is_malformed")


def _read_matching_lines(
    spark: SparkSession, root: str, patterns: Sequence[str]
) -> DataFrame:
    """Read lines from snapshot files matching any of `patterns`; other files may be included."""
    if is_packed(root):
        packed_lines = spark.read.schema(TABLE_SCHEMAS["snapshot_lines"]).parquet(root)
        lines = packed_lines.withColumn("after_header", col("line_no") > 1)
    else:
        lines = _read_tree(spark, Folder(spark, root), patterns)
    path = col("path")
    return lines.filter(
        path.rlike(r"^[^/]{10}-[^/]{10}/")
        & parse_day(substring(path, 1, 10)).isNotNull()
        & parse_day(substring(path, 12, 10)).isNotNull()
    ).select(
        path,
        substring(path, 1, 21).alias("snapshot"),
        substr(path, lit(23)).alias("file"),
        path.rlike(r"^[^/]+/[^/]*\.csv\z").alias("is_csv"),
        "after_header",
        "line",
    )


def _read_tree(spark: SparkSession, tree: Folder, patterns: Sequence[str]) -> DataFrame:
    """Union the CSV lines with the file listing, since scans skip empty files like `_SUCCESS`."""
    paths = [path for pattern in patterns for path in tree.glob(pattern)]
    listing = spark.createDataFrame(
        [(path, "", False) for path in paths],
        "path STRING, line STRING, after_header BOOLEAN",
    )
    csv_files = [
        literal_glob(f"{tree.path}/{path}") for path in paths if path.endswith(".csv")
    ]
    if not csv_files:
        return listing
    lines = spark.read.text(csv_files).select(
        substring_index("_metadata.file_path", "/", -2).alias("path"),
        col("value").alias("line"),
        (col("value") != ",".join(CSV_FIELDS)).alias("after_header"),
    )
    return lines.unionByName(listing)
