"""Data quality reports for raw files and delivered events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline_outer,
    sha2,
    unhex,
    when,
)

from tallyspan.functions.json_values import (
    parse_object_members,
    token_to_text,
    get_token_type,
)
from tallyspan.functions.times import is_late
from tallyspan.schemas import EVENT_COLUMNS
from tallyspan.sources.minute_files import filter_valid_events
from tallyspan.storage.scratch import checkpoint_to_scratch

_NULL_COUNTS = {
    "n_no_account": "account_id",
    "n_no_user": "user_id",
    "n_no_module": "module",
    "n_no_activity": "activity",
    "n_no_ts": "ts",
}


def damaged_files(documents: DataFrame) -> DataFrame:
    """List files with corrupt documents: `refused` if no event is valid, otherwise `damaged`."""
    return (
        documents.groupBy("path", "client", "event_date")
        .agg(
            count_if(~col("is_corrupt")).alias("n_events"),
            count_if("is_corrupt").alias("n_corrupt"),
        )
        .filter(col("n_corrupt") > 0)
        .withColumn(
            "status", when(col("n_events") == 0, "refused").otherwise("damaged")
        )
    )


def detect_schema_drift(documents: DataFrame) -> DataFrame:
    """Report the date range seen and days absent per client, top-level JSON field and type.

    Events with no fields are kept with a null field so their date counts as a client day.
    """
    daily_counts = checkpoint_to_scratch(
        filter_valid_events(documents)
        .select(
            "client", "event_date", inline_outer(parse_object_members(col("document")))
        )
        .withColumns(
            {
                "field": token_to_text(col("key")),
                "json_type": get_token_type(col("value")),
            }
        )
        .groupBy("client", "event_date", "field", "json_type")
        .agg(count("*").alias("n_events"))
    )
    client_days = daily_counts.groupBy("client").agg(
        count_distinct("event_date").alias("client_days")
    )
    return (
        daily_counts.dropna(subset="field")
        .groupBy("client", "field", "json_type")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            count("*").alias("n_days"),
        )
        .join(client_days, "client")
        .withColumn("n_days_absent", col("client_days") - col("n_days"))
        .drop("client_days")
    )


def compute_event_quality(events: DataFrame) -> DataFrame:
    """Count duplicates, nulls, `ts`/`event_date` mismatches and late rows per client and day."""
    # Group by a hash of `props`, since the full value would dominate the shuffle size.
    props_digest = unhex(sha2("props", 256)).alias("props_digest")
    delivery_counts = events.groupBy(*EVENT_COLUMNS, props_digest).agg(
        count("*").alias("n_rows"),
        count_if(is_late(col("arrived_at"), col("event_date"))).alias("n_late"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    return delivery_counts.groupBy("client", "event_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(col("n_rows") - 1).alias("n_redelivered"),
        *(
            count_rows_where(col(column).isNull()).alias(name)
            for name, column in _NULL_COUNTS.items()
        ),
        count_rows_where(col("ts").cast("date") != col("event_date")).alias(
            "n_off_day"
        ),
        F.sum("n_late").alias("n_late"),
    )
