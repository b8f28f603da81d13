"""Test the CLI end to end, from raw files and typed tables to exported results."""

from datetime import datetime
from pathlib import Path

import pytest

from tallyspan.cli import main
from tallyspan.plans.screening import screened_events
from tallyspan.sources.tables import TABLE_SCHEMAS
from tallyspan.storage.csv_export import read_exported
from tests.helpers import (
    AS_OF,
    ago,
    multiset,
    make_event,
    make_df,
    json_lines,
    rows,
    write_tree,
)


@pytest.fixture
def run(warehouse):
    def run_command(command, *arguments):
        main([command, "--warehouse", warehouse.root, *map(str, arguments)])

    return run_command


@pytest.fixture
def saved(spark, tmp_path):
    def save_table(name, records):
        make_df(spark, records, TABLE_SCHEMAS[name]).write.parquet(str(tmp_path / name))
        return tmp_path / name

    return save_table


@pytest.fixture
def input_root(tmp_path):
    files = {
        f"acme/{ago(days_ago)}/12-00.json": json_lines(days_ago)
        for days_ago in (1, 2, 400)
    }
    return write_tree(tmp_path / "input", files)


def test_daily_run_can_be_queried(run, input_root, capsys):
    run("rebuild", "--input", input_root, "--as-of", AS_OF)
    run("daily", "--input", input_root, "--as-of", AS_OF, "--windows", 1, 7)
    statement = "SELECT concat('answer ', (SELECT max(n_users) FROM unique_users), count(*)) FROM analytics"
    run("sql", "--as-of", AS_OF, statement)
    assert "|answer 22" in capsys.readouterr().out


def test_daily_local_accepts_timestamp_with_utc_offset(
    run, saved, warehouse, input_root
):
    tenants_path = saved("tenants", [("acme", "America/Denver")])
    options = (
        "--tenants",
        tenants_path,
        "--run-at",
        "2024-11-05T12:00+09:00",
        "--windows",
        1,
    )
    run("daily-local", "--input", input_root, *options)
    assert warehouse.results.partitions() == [str(ago(1))]


def test_results_of_typed_events_can_be_exported(
    spark, run, saved, warehouse, tmp_path
):
    events_path = saved("usage_events", [make_event(1), make_event(3)])
    run("incremental", "--events", events_path, "--as-of", AS_OF, "--windows", 7)
    run(
        "catch-up",
        "--events",
        events_path,
        "--first-run",
        ago(1),
        "--as-of",
        AS_OF,
        "--windows",
        7,
    )
    run("export", "--as-of", ago(1), "--export-to", tmp_path / "out")
    exported = read_exported(spark, str(tmp_path / "out"), ago(1))
    assert rows(exported, "measure") == multiset(
        ("activities",), ("modules",), ("uniques",)
    )


def test_retention_marks_expired_data_obsolete_without_deleting_files(
    run, warehouse, input_root, capsys
):
    run("compact", "--input", input_root)
    run("retain", "--as-of", AS_OF)
    assert rows(warehouse.compacted_events.read(), "user_id") == multiset((1,), (2,))
    run("obsolete")
    (expired_uri,) = capsys.readouterr().out.splitlines()
    (partition_dir,) = Path(expired_uri.removeprefix("file:")).glob("**/event_date=*")
    assert partition_dir.name == f"event_date={ago(400)}" and list(
        partition_dir.glob("*/*.parquet")
    )


def test_users_can_be_erased(run, saved, warehouse):
    run(
        "build-usage",
        "--events",
        saved("usage_events", [make_event(user_id=1), make_event(user_id=2)]),
    )
    run(
        "erase",
        "--requests",
        saved("erasure_requests", [(1, "acme", 1)]),
        "--as-of",
        AS_OF,
    )
    assert rows(warehouse.daily_usage.read(), "user_id") == multiset((2,))


def test_restate_includes_late_arriving_events(run, saved, warehouse):
    events_path = saved(
        "usage_events",
        [make_event(), make_event(user_id=2, arrived_at=datetime(2024, 11, 6))],
    )
    for command, n_users in (("incremental", 1), ("restate", 2)):
        run(command, "--events", events_path, "--as-of", AS_OF, "--windows", 7)
        assert rows(
            warehouse.results.read().filter("measure = 'uniques'"), "n"
        ) == multiset((n_users,))


def test_ingest_is_idempotent(run, warehouse, input_root):
    for _ in range(2):
        run("ingest", "--input", input_root)
    assert rows(warehouse.counted_usage.read(), "n_events") == multiset(
        (1,), (1,), (1,)
    )


def test_accepts_packed_files_as_input(run, warehouse, input_root):
    run("pack", "--input", input_root)
    write_tree(Path(input_root), {f"acme/{ago(2)}/late.json": json_lines(3)})
    run("pack", "--input", input_root)
    run("rebuild", "--input", warehouse.packed_files, "--as-of", AS_OF)
    (span,) = warehouse.finished_snapshots()
    assert rows(warehouse.snapshot(span).read(), "user_id") == multiset(
        (1,), (2,), (3,)
    )

    run("ingest", "--input", warehouse.packed_files)
    assert warehouse.counted_usage.read().count() == 4


def test_older_reports_screen_and_expire_states_commands(
    run, saved, warehouse, input_root
):
    run("older-reports", "--input", input_root, "--as-of", AS_OF, "--windows", 7)
    assert len(list(Path(warehouse.root).glob("older_reports/acme/**/*.csv"))) == 3
    events_path = saved("usage_events", [make_event(5)])
    run("screen", "--events", events_path)
    assert screened_events(warehouse).count() == 1
    for days_ago in (2, 1):
        run(
            "incremental",
            "--events",
            events_path,
            "--as-of",
            ago(days_ago),
            "--windows",
            7,
        )
    run("expire-states", "--as-of", AS_OF)
    assert warehouse.run_state.partitions() == [str(ago(1))]
