"""Test the daily job on real directory trees: incremental runs, reruns and restarts.

The malformed input lines are synthetic.
"""

from datetime import datetime
from pathlib import Path

import pytest

from tallyspan.plans import daily, deliveries, ingest, views, year
from tallyspan.sources.csv_snapshots import CSV_FIELDS
from tallyspan.sources.tables import TABLE_SCHEMAS
from tallyspan.spans import Span
from tallyspan.storage.csv_export import read_exported
from tallyspan.storage.files import Folder
from tallyspan.storage.housekeeping import list_obsolete_folders
from tests.helpers import (
    AS_OF,
    SimulatedCrash,
    ago,
    multiset,
    make_df,
    json_lines,
    rows,
    stopping_at,
    write_tree,
)


@pytest.fixture
def input_root(tmp_path):
    """Write one event on each of several days, using the event's age in days as its user ID."""
    files = {
        f"acme/{ago(age)}/12-00.json": json_lines(age) for age in (0, 1, 2, 3, 365, 366)
    }
    return write_tree(tmp_path / "input", files | {f"acme/{ago(1)}/12-01.json": "junk"})


@pytest.fixture
def csv_root(tmp_path):
    def make_csv(user_id):
        lines = [
            ",".join(CSV_FIELDS),
            f"1,a,m,,{user_id},,acme,{ago(9)}",
            "short,line",
            "",
        ]
        return "\n".join(lines) + "\n"

    complete = Span.year_before(ago(2)).name
    incomplete = Span.year_before(ago(1)).name
    files = {
        f"{complete}/a.csv": make_csv(70),
        f"{complete}/_SUCCESS": "",
        f"{incomplete}/a.csv": make_csv(80),
    }
    return write_tree(tmp_path / "old runs", files)


def get_distinct_user_ids(df):
    return sorted({user_id for (user_id,) in rows(df, "user_id")} - {None})


def test_next_run_reads_only_new_day_and_reuses_partitions(warehouse, input_root):
    first_run = daily.run_daily(warehouse, input_root, ago(1))
    assert (first_run.year.source, get_distinct_user_ids(first_run.results)) == (
        None,
        [2, 3, 365, 366],
    )

    write_tree(Path(input_root), {f"acme/{ago(3)}/late.json": json_lines(99)})
    second_run = daily.run_daily(warehouse, input_root, AS_OF)
    assert (second_run.year.source, second_run.year.n_corrupt) == (
        first_run.year.span,
        1,
    )
    assert get_distinct_user_ids(second_run.results) == [1, 2, 3, 365]
    old_snapshot = warehouse.snapshot(first_run.year.span)
    new_snapshot = warehouse.snapshot(second_run.year.span)
    assert set(new_snapshot.folders()) - set(old_snapshot.folders()) == set(
        new_snapshot.folders([ago(1)])
    )
    assert get_distinct_user_ids(old_snapshot.read()) == [2, 3, 365, 366]

    state_df = warehouse.snapshot_state(second_run.year.span).read()
    assert get_distinct_user_ids(state_df.filter("change = 'kept'")) == [2, 3, 365]


def test_logs_warnings_for_rerun_and_empty_windows(warehouse, input_root, caplog):
    write_tree(Path(input_root), {f"quiet/{ago(3)}/a.json": json_lines(1)})
    daily.run_daily(warehouse, input_root, AS_OF, [2, 3])
    caplog.clear()
    daily.run_daily(warehouse, input_root, AS_OF, [2, 3])
    no_data_warning, rerun_warning = (
        record.message for record in caplog.records if record.levelname == "WARNING"
    )
    assert (
        no_data_warning
        == f"client 'quiet' has no day folder from {ago(2)} through {AS_OF}"
    )
    assert "no file is read" in rerun_warning and "rebuild" in rerun_warning


def test_extra_fields_are_preserved_in_snapshot_and_view(spark, warehouse, tmp_path):
    files = {
        f"acme/{ago(2)}/a": json_lines(1, device="web"),
        f"acme/{ago(1)}/a": json_lines(2, device="ios", geo={"zip": 7}),
    }
    root = write_tree(tmp_path / "input", files)
    query = "SELECT user_id, fields:device::string, fields:geo.zip::int FROM analytics"
    year.roll_forward(warehouse, root, ago(1))
    views.register_events(year.roll_forward(warehouse, root, AS_OF).events)
    assert sorted(spark.sql(query).collect()) == [(1, "web", None), (2, "ios", 7)]
    daily.compute_single_day_usage(spark, root, ago(1))
    assert spark.sql(query).collect() == [(2, "ios", 7)]


def test_legacy_reports_are_exported_as_one_file_each(spark, tmp_path, caplog):
    files = {
        f"acme/{ago(2)}/a": json_lines(5) + json_lines(5, module="n"),
        "new/notes": "",
    }
    root = write_tree(tmp_path / "input", files)
    output = tmp_path / "output"
    deliveries.export_legacy_reports(spark, root, str(output), AS_OF, [3, 9])
    status_df = deliveries.export_legacy_reports(
        spark, root, str(output), AS_OF, [1, 2, 3]
    )
    assert set(rows(status_df, "client", "days_back", "status")) == {
        *[("acme", 1, "no_days"), ("acme", 2, "empty"), ("acme", 3, "written")],
        *[("new", n, "no_days") for n in (1, 2, 3)],
    }
    assert [
        file.read_text() for file in sorted(output.glob("acme/results/*/*/*/*.csv"))
    ] == [
        "n_activities,user_id,account_id,activity\n1,5,1,a\n1,5,1,a\n",
        "n_modules,user_id,account_id\n2,5,1\n",
        "n_users,user_id,account_id\n1,5,1\n",
    ]
    assert (
        f"client 'acme' has no day folder from {ago(1)} through {AS_OF}"
        in caplog.messages
    )


def test_rebuild_includes_late_files_in_subsequent_runs(warehouse, input_root):
    daily.run_daily(warehouse, input_root, ago(1), 7)
    write_tree(Path(input_root), {f"acme/{ago(3)}/late.json": json_lines(99)})
    year.rebuild_year(warehouse, input_root, ago(1))
    assert get_distinct_user_ids(
        daily.run_daily(warehouse, input_root, AS_OF, 7).results
    ) == [1, 2, 3, 99]


def test_partitions_shared_with_retained_snapshot_are_not_obsolete(
    warehouse, input_root
):
    old_span = year.roll_forward(warehouse, input_root, ago(1)).span
    year.roll_forward(warehouse, input_root, AS_OF)
    (rejects_folder,) = list_obsolete_folders(warehouse, keep_snapshots=2)
    assert rows(
        warehouse.spark.read.parquet(rejects_folder), "reject.document"
    ) == multiset(("junk",))
    manifest_folder, *data_folders = sorted(
        set(list_obsolete_folders(warehouse, keep_snapshots=1)) - {rejects_folder}
    )
    assert manifest_folder.endswith(old_span.name)
    assert data_folders == warehouse.snapshot(old_span).folders([ago(366)])


def test_run_resumes_from_complete_csv_snapshot(warehouse, input_root, csv_root):
    result = year.roll_forward(warehouse, input_root, AS_OF, csv_root)
    assert rows(result.with_origin(), "user_id", "origin") == multiset(
        (70, "snapshot"), (2, "file"), (1, "file")
    )
    assert result.n_malformed == 2


def test_lists_files_only_for_selected_csv_snapshot(
    warehouse, input_root, csv_root, monkeypatch
):
    def spy_glob(folder, pattern):
        paths = original_glob(folder, pattern)
        listed_paths.extend(path for path in paths if path.endswith(".csv"))
        return paths

    original_glob, listed_paths = Folder.glob, []
    monkeypatch.setattr(Folder, "glob", spy_glob)
    for as_of in (ago(1), AS_OF):
        year.roll_forward(warehouse, input_root, as_of, csv_root)
    assert listed_paths == [f"{Span.year_before(ago(2)).name}/a.csv"]


def test_empty_run_does_not_supersede_csv_snapshot(warehouse, tmp_path, csv_root):
    empty_root = write_tree(tmp_path / "bare", {"notes.txt": "nothing yet"})
    daily.run_daily(warehouse, empty_root, ago(2), 30)
    assert get_distinct_user_ids(
        daily.run_daily(warehouse, empty_root, AS_OF, 30, csv_root).results
    ) == [70]


def test_import_is_idempotent(warehouse, csv_root):
    assert [ingest.import_snapshots(warehouse, csv_root) for _ in range(2)] == [2, 2]
    assert rows(
        warehouse.imported_snapshots.read(), "event_date", "user_id"
    ) == multiset((ago(9), 70))


@pytest.mark.parametrize("step", [1, 2, 3, 5])
def test_restart_after_crash_produces_same_output(spark, warehouse, input_root, step):
    with pytest.raises(SimulatedCrash), stopping_at(step):
        daily.run_daily(warehouse, input_root, AS_OF, [3])
    assert bool(warehouse.finished_snapshots()) == (step > 2)
    run = daily.run_daily(warehouse, input_root, AS_OF, [3])
    assert rows(run.year.events, "user_id") == multiset((1,), (2,), (3,), (365,))
    assert rows(run.results.filter("measure = 'uniques'"), "n") == multiset((3,))
    assert rows(read_exported(spark, warehouse.export_root, AS_OF)) == rows(run.results)
    assert warehouse.quarantine.read().count() == 1


def test_results_can_be_exported_to_input_root(warehouse, input_root):
    daily.run_daily(warehouse, input_root, AS_OF, 1, export_root=input_root)
    assert list(Path(input_root).glob("acme/results/2024-11-05/uniques/1/*.csv"))
    assert year.rebuild_year(warehouse, input_root, AS_OF).n_corrupt == 1


def test_empty_year_writes_nothing(warehouse, input_root):
    assert year.rebuild_year(warehouse, input_root, ago(1000)).events.isEmpty()
    assert not Path(warehouse.root).exists()


def test_rejects_windows_longer_than_snapshot(warehouse, input_root):
    with pytest.raises(ValueError, match="exceeds"):
        daily.run_daily(warehouse, input_root, AS_OF, [366])


def test_local_time_runs_preserve_other_clients_results_for_same_date(
    spark, warehouse, tmp_path
):
    zones = [("east", "Asia/Tokyo"), ("west", "America/Denver")]
    tenants_df = make_df(spark, zones, TABLE_SCHEMAS["tenants"])
    clients = ("east", "west", "stray")
    files = {
        f"{client}/{ago(age)}/a.json": json_lines(age)
        for client in clients
        for age in (1, 2, 3)
    }
    root = write_tree(tmp_path / "input", files)

    daily.run_daily_local(warehouse, root, tenants_df, datetime(2024, 11, 4, 3), 7)
    daily.run_daily_local(
        warehouse, root, tenants_df, datetime(2024, 11, 5, 3), 7, read_from=ago(1)
    )
    published_df = warehouse.results.read()
    assert rows(
        published_df.filter("measure = 'uniques'"), "client", "as_of", "n"
    ) == multiset(
        *[
            ("east", ago(1), 2),
            ("east", AS_OF, 3),
            ("stray", ago(1), 2),
            ("stray", AS_OF, 3),
        ],
        *[("west", ago(2), 1), ("west", ago(1), 2)],
    )
    exported_df = read_exported(spark, warehouse.export_root, ago(1))
    assert rows(exported_df) == rows(warehouse.results.read([ago(1)]))


def test_single_day_usage_registers_view(spark, input_root):
    assert get_distinct_user_ids(
        daily.compute_single_day_usage(spark, input_root, ago(2))
    ) == [2]
    assert rows(spark.table("analytics"), "client", "date") == multiset(
        ("acme", str(ago(2)))
    )


@pytest.mark.parametrize(
    ("counted", "group"),
    [
        ("activity", "user_id, module, activity"),
        ("module", "user_id"),
        ("user_id", "user_id"),
    ],
)
def test_legacy_open_ended_reports_run_on_single_day_view(
    spark, input_root, counted, group
):
    daily.compute_single_day_usage(spark, input_root, ago(2))
    report_df = spark.sql(
        f"SELECT count(DISTINCT {counted}) AS n FROM analytics "
        f"WHERE date >= '{ago(2)}' GROUP BY account_id, {group}"
    )
    assert rows(report_df) == multiset((1,))
