"""Predefined queries: functions taking `(spark, tables_dir)` that run one job or report end to end.

Each query reads its input tables from `tables_dir`. Queries that write tables use a fresh warehouse
under `spark.checkpoint.dir`. Each module has a companion `<name>_sql` module with equivalent
DuckDB SQL, which the tests use to verify the results.
"""
