"""Idempotent updates to date-partitioned tables."""

from pyspark.sql import DataFrame

from tallyspan.storage.tables import Table


def insert_missing(table: Table, df: DataFrame) -> None:
    """Deduplicate `df` and append the rows not yet in `table`, without modifying existing files."""
    table.append(table.missing(df.select(*table.columns).distinct()))


def replace_client_days(table: Table, df: DataFrame, client_days: DataFrame) -> None:
    """Overwrite the folders for `client_days` with `df`; no other folder is read or written."""
    if table.partition_by[1:] != ("client",):
        raise ValueError(f"{table.root} has no folder per day and client")
    folder_keys = client_days.select(*table.partition_by).distinct()
    table.replace_folders(df, folder_keys.collect() if table.partitions() else ())
