"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspan import schemas
from tallyspan.sources.tables import TABLE_SCHEMAS, table_path
from tallyspan.storage.files import Folder

AS_OF = date(2024, 11, 5)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def ago(n_days):
    """Return the date `n_days` before the run date."""
    return AS_OF - timedelta(days=n_days)


def make_event(age=1, **fields):
    """Build a delivered event dated `age` days before the run date."""
    noon = datetime.combine(ago(age), time(12))
    defaults = {
        "client": "acme",
        "account_id": 1,
        "user_id": 1,
        "module": "m",
        "activity": "a",
    }
    return {
        **defaults,
        "event_date": ago(age),
        "ts": noon,
        "arrived_at": noon,
        **fields,
    }


def make_df(spark, records, schema=schemas.DELIVERY):
    """Build a DataFrame from dicts or tuples. Missing fields are null."""
    struct = StructType.fromDDL(schema)
    dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(dicts, to_arrow_schema(struct)), struct
    )


def rows(df, *columns):
    """Collect rows as a multiset of tuples, selecting only `columns` if given."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def multiset(*tuples):
    """Build a multiset to compare with the result of `rows`."""
    return Counter(tuples)


def json_lines(*user_ids, **fields):
    """Return JSON Lines content for a minute file with one event per user."""
    defaults = {"account_id": 1, "module": "m", "activity": "a"}
    return "".join(
        json.dumps({**defaults, "user_id": user, **fields}) + "\n" for user in user_ids
    )


def write_tree(root: Path, files):
    """Write `files`, a mapping of relative paths to contents, and return the root path."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def connect_duckdb(tables_dir):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(tables_dir, name)).create_view(name)
    return connection


def assert_matches_sql(df, tables_dir, sql):
    """Assert that `df` has the same schema and rows as `sql`, rounding doubles to nine decimals."""
    connection = connect_duckdb(tables_dir)
    connection.register("actual", df.toArrow())
    connection.sql(f"CREATE TABLE expected AS {sql}")
    actual = connection.table("actual")
    expected = connection.table("expected")
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    columns = ", ".join(
        f'round("{name}", 9)' if dtype == "double" else f'"{name}"'
        for name, dtype in df.dtypes
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        diff_sql = f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} LIMIT 5"
        assert (
            connection.sql(diff_sql).fetchall() == []
        ), f"rows only in the {left} result"


@contextmanager
def stopping_at(step):
    """Simulate a crash just before the `step`-th rename. All writes are committed by renaming."""
    original_move = Folder.move
    call_counter = count(1)

    def move_or_crash(folder, source, target):
        if next(call_counter) == step:
            raise SimulatedCrash
        original_move(folder, source, target)

    with mock.patch.object(Folder, "move", move_or_crash):
        yield
