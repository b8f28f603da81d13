"""Input tables for the built-in corpus queries, each stored as a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyspan.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING, answer STRING",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
