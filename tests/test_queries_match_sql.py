"""Compare built-in queries with exact results to reference SQL on sample, edge-case and empty data."""

from importlib import import_module

import pytest

from tallyspan.settings import preferring
from tests.helpers import assert_matches_sql

UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _iter_queries_with_sql(
    module_names=("measures", "reports", "files", "jobs", "stores", "streams")
):
    for module_name in module_names:
        query_module = import_module(f"tallyspan.queries.{module_name}")
        sql_module = import_module(f"tallyspan.queries.{module_name}_sql")
        for name, query in vars(query_module).items():
            if getattr(
                query, "__module__", None
            ) == query_module.__name__ and not name.startswith("_"):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


def _get_test_cases(*names):
    return [case for case in _iter_queries_with_sql() if not names or case.id in names]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize(("query", "sql"), _get_test_cases())
def test_query_matches_sql(spark, request, capsys, tables, query, sql):
    tables_dir = request.getfixturevalue(tables)
    result = query(spark, tables_dir)
    assert_matches_sql(result, tables_dir, sql)
    result.explain()
    plan = capsys.readouterr().out
    assert [node for node in UNSCALABLE_NODES if node in plan] == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        *_iter_queries_with_sql(["measures", "reports"]),
        *_get_test_cases(
            "read_minute_files",
            "daily_run",
            "year_field_breakdown",
            "filter_automated_users",
        ),
    ],
)
def test_query_matches_sql_with_nulls_and_duplicates(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)


@pytest.mark.parametrize(
    ("query", "sql"),
    _get_test_cases(
        "answer_stat_requests",
        "erase_users",
        "frequent_module_sets",
        "linked_accounts",
        "module_adoption",
        "restate_late_results",
    ),
)
def test_query_matches_sql_when_lookups_exceed_broadcast_limit(
    spark, awkward_tables, monkeypatch, query, sql
):
    monkeypatch.setattr("tallyspan.joins.MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr("tallyspan.joins.ROWS_PER_SALT", 2)
    assert_matches_sql(query(spark, awkward_tables), awkward_tables, sql)


@pytest.mark.parametrize(
    ("query", "sql"), _get_test_cases("module_transitions", "activity_rank")
)
def test_query_matches_sql_when_skewed_users_span_partitions(
    spark, awkward_tables, monkeypatch, query, sql
):
    monkeypatch.setattr("tallyspan.operators.journeys.MAX_SORTED_EVENTS", 40)
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with preferring(spark, small_partitions_conf):
        assert_matches_sql(query(spark, awkward_tables), awkward_tables, sql)


@pytest.mark.parametrize(
    ("query", "sql"), _get_test_cases("module_affinity", "frequent_module_sets")
)
def test_query_matches_sql_when_wide_baskets_are_redistributed(
    spark, awkward_tables, monkeypatch, query, sql
):
    monkeypatch.setattr("tallyspan.operators.baskets.WIDE_BASKET", 3)
    assert_matches_sql(query(spark, awkward_tables), awkward_tables, sql)
