"""Status checks for yearly snapshots and reconciliation against the raw files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, nullif, substring

from tallyspan.schemas import DAILY_USAGE_COLUMNS
from tallyspan.sources.csv_snapshots import parse_lines
from tallyspan.spans import Span


def build_catalog(lines: DataFrame, selected_span: Span | None) -> DataFrame:
    """List each CSV snapshot's date range, completion status and valid and malformed row counts."""
    file_stats = (
        lines.select("snapshot", "file", "is_csv")
        .distinct()
        .groupBy("snapshot")
        .agg(
            bool_or(col("file") == "_SUCCESS").alias("finished"),
            count_if("is_csv").alias("n_files"),
        )
    )
    row_counts = (
        parse_lines(lines)
        .groupBy("snapshot")
        .agg(
            count_if(~col("is_malformed")).alias("n_rows"),
            count_if("is_malformed").alias("n_malformed"),
        )
    )
    catalog = file_stats.join(row_counts, "snapshot", "left").fillna(
        {"n_rows": 0, "n_malformed": 0}
    )
    return catalog.select(
        "snapshot",
        substring("snapshot", 1, 10).cast("date").alias("from_date"),
        substring("snapshot", 12, 10).cast("date").alias("to_date"),
        "finished",
        "n_files",
        "n_rows",
        "n_malformed",
        col("snapshot")
        .eqNullSafe(selected_span.name if selected_span else None)
        .alias("chosen"),
    )


def reconcile(snapshot_rows: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Return the client-days on which usage differs between a snapshot and the raw events.

    Empty strings are treated as null on both sides, since CSV snapshots cannot distinguish them.
    """

    def tag_source(df: DataFrame, is_raw: bool) -> DataFrame:
        return df.select(*DAILY_USAGE_COLUMNS, lit(is_raw).alias("is_raw"))

    presence_flags = (
        tag_source(snapshot_rows, False)
        .unionByName(tag_source(raw_events, True))
        .withColumns({name: nullif(name, lit("")) for name in ("module", "activity")})
        .groupBy(*DAILY_USAGE_COLUMNS)
        .agg(
            bool_or(~col("is_raw")).alias("in_snapshot"),
            bool_or("is_raw").alias("in_raw"),
        )
    )
    daily_counts = presence_flags.groupBy("client", "event_date").agg(
        count_if("in_snapshot").alias("n_snapshot"),
        count_if("in_raw").alias("n_raw"),
        count_if(~col("in_snapshot")).alias("n_missing"),
        count_if(~col("in_raw")).alias("n_extra"),
    )
    return daily_counts.filter(col("n_missing") + col("n_extra") > 0)
