"""Usage breakdowns by arbitrary extra JSON fields, with no predefined schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_distinct,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tallyspan.functions.evaluation import bind_once
from tallyspan.functions.json_values import (
    extract_leaves,
    token_to_text,
    get_token_type,
)
from tallyspan.sources.minute_files import EVENT_FIELDS


def compute_field_breakdown(events: DataFrame) -> DataFrame:
    """Count events and users per client, `field`, `json_type` and `value` in `further_fields`.

    A field's numeric values are aggregated into one row with a null `value` and their min and max.
    An event that contains the same value several times is counted once.
    """

    def build_entry(leaf: Column, n_events: int, number: Column) -> Column:
        token = leaf["token"]
        return struct(
            leaf["field"].alias("field"),
            get_token_type(token).alias("json_type"),
            when(token.isin("true", "false"), token)
            .otherwise(token_to_text(token))
            .alias("value"),
            lit(n_events).alias("n_events"),
            number.cast("double").alias("number"),
        )

    def build_entries(leaves: Column) -> Column:
        values = array_distinct(
            transform(leaves, lambda leaf: build_entry(leaf, 1, lit(None)))
        )
        numbers = F.filter(
            leaves, lambda leaf: get_token_type(leaf["token"]) == "number"
        )
        return concat(
            values, transform(numbers, lambda leaf: build_entry(leaf, 0, leaf["token"]))
        )

    return (
        events.select(
            "client",
            "user_id",
            inline(bind_once(extract_leaves(col("further_fields")), build_entries)),
        )
        .filter(~col("field")[0].isin(*EVENT_FIELDS))
        .groupBy("client", "field", "json_type", "value")
        .agg(
            F.sum("n_events").alias("n_events"),
            count_distinct("user_id").alias("n_users"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )
