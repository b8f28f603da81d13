"""Default run date and main input table for the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyspan.sources.tables import read_table

AS_OF = date(2024, 11, 5)


def usage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the typed usage events table."""
    return read_table(spark, tables_dir, "usage_events")
