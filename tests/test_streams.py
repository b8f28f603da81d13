"""Tests for streaming jobs: mid-batch crash recovery, late events and file tree ingestion."""

import os
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tallyspan import schemas
from tallyspan.plans.ingest import pack_files
from tallyspan.queries import streams, streams_sql
from tallyspan.sources.minute_files import stream_files
from tallyspan.sources.tables import TABLE_SCHEMAS, read_table, table_path
from tallyspan.storage.files import Folder
from tallyspan.storage.tables import Table
from tallyspan.streaming import alerts, measures, minute_files, periods, replay
from tallyspan.streaming.runner import Batch, read_landing, run_available
from tests.helpers import (
    AS_OF,
    SimulatedCrash,
    ago,
    assert_matches_sql,
    multiset,
    make_event,
    make_df,
    json_lines,
    rows,
    write_tree,
)

STREAM_FUNCTION_NAMES = [name for name in vars(streams) if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAM_FUNCTION_NAMES)
def test_mid_batch_crashes_do_not_lose_or_duplicate_data(spark, awkward_tables, name):
    """Crash and restart the job immediately after the second commit to each of its tables."""
    original_move, crashed_paths = Folder.move, []

    def move_then_crash(folder, source, target):
        original_move(folder, source, target)
        if int(target.removesuffix(".json")) == 2:
            crashed_paths.append(folder.path)
            raise SimulatedCrash

    def run_with_restarts(session, writer):
        n_crashes = len(crashed_paths)
        try:
            run_available(session, writer)
        except StreamingQueryException:
            assert len(crashed_paths) > n_crashes
            run_with_restarts(session, writer)

    with (
        mock.patch.object(Folder, "move", move_then_crash),
        mock.patch.object(replay, "run_available", run_with_restarts),
    ):
        result = getattr(streams, name)(spark, awkward_tables)
    assert crashed_paths
    assert_matches_sql(result, awkward_tables, getattr(streams_sql, name.upper()))


@pytest.mark.parametrize("name", ["stream_usage_measures", "stream_last_seen"])
def test_results_are_independent_of_order_and_batch_size(
    spark, awkward_tables, tmp_path, name
):
    """Stream a table in place from unordered files with widely varying modification times."""
    for table in ("usage_events", "minute_files"):
        shuffled = read_table(spark, awkward_tables, table).repartition(5)
        shuffled.write.parquet(table_path(tmp_path, table))
    for month, file in enumerate(tmp_path.glob("*/*.parquet")):
        os.utime(file, (0, 1e9 + month * 3e6))
    with mock.patch.object(
        streams, "replay", partial(replay.replay, files_per_batch=1)
    ):
        result = getattr(streams, name)(spark, str(tmp_path))
    assert_matches_sql(result, awkward_tables, getattr(streams_sql, name.upper()))


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends events to the landing folder and reads it as a stream."""

    def land_events(*events):
        make_df(spark, events).write.mode("append").parquet(str(tmp_path / "landing"))
        return read_landing(spark, str(tmp_path / "landing"), schemas.DELIVERY)

    return land_events


def test_late_events_shorten_and_retract_inactivity_alert(spark, warehouse, land):
    expected_by_event_age = {
        31: multiset((ago(30), 30, None)),
        5: multiset((ago(30), 25, ago(5))),
        16: multiset((ago(30), 14, ago(16))),
        30: multiset(),
    }
    for age, expected in expected_by_event_age.items():
        run_available(
            spark, alerts.watch_accounts(warehouse, land(make_event(age)), AS_OF)
        )
        current_alerts = alerts.read_inactivity_alerts(warehouse, AS_OF)
        assert rows(current_alerts, "silent_from", "n_days", "resumed_on") == expected


def test_events_after_local_day_cutoff_are_routed_to_late_deliveries(
    spark, warehouse, land
):
    tenants = make_df(spark, [("acme", "Asia/Tokyo")], TABLE_SCHEMAS["tenants"])
    before_cutoff = datetime(2024, 11, 4, 17, 59)
    cutoff = datetime(2024, 11, 4, 18)
    stream = land(
        make_event(arrived_at=before_cutoff), make_event(user_id=2, arrived_at=cutoff)
    )
    run_available(spark, periods.close_local_days(warehouse, stream, tenants))
    daily_metrics = periods.closed_days(warehouse).read().drop("month")
    assert rows(daily_metrics) == multiset(("acme", ago(1), 1, 2, 1))
    assert rows(periods.late_deliveries(warehouse).read(), "user_id") == multiset((2,))


@pytest.mark.parametrize(
    "job",
    [measures.track_measures, periods.count_hourly_usage, periods.close_local_days],
)
def test_small_batch_scans_and_compacts_few_historical_partitions(
    spark, warehouse, land, monkeypatch, job
):
    def list_data_folders():
        return {
            file.parent for file in Path(warehouse.root).glob("**/data/**/*.parquet")
        }

    tenants = make_df(spark, [], TABLE_SCHEMAS["tenants"])
    job_args = {
        measures.track_measures: [AS_OF],
        periods.close_local_days: [tenants],
    }.get(job, [])
    history = [
        make_event(age, user_id=age, arrived_at=make_event(age - 2)["ts"])
        for age in range(3, 360, 12)
    ]
    run_available(spark, job(warehouse, land(*history), *job_args))
    folders_before = list_data_folders()

    monkeypatch.setattr("tallyspan.storage.tables.MAX_PIECES", 1)
    with mock.patch.object(
        Table, "_scan", autospec=True, side_effect=Table._scan
    ) as scan:
        run_available(
            spark, job(warehouse, land(history[0] | {"activity": "new"}), *job_args)
        )
    scanned_folders = {
        folder for call in scan.call_args_list for folder in call.args[1]
    }
    assert len(folders_before) > 40
    assert (
        0 < len(scanned_folders) <= 6
        and 0 < len(list_data_folders() - folders_before) <= 6
    )


def test_new_files_in_tree_are_ingested_exactly_once(spark, warehouse, tmp_path):
    # The corrupt line is synthetic test data.
    file_batches = [
        {
            f"a b/{ago(366)}/a.json": json_lines(1),
            f"a b/{ago(2)}/a.json": json_lines(2) + "junk",
        },
        {
            f"a b/{ago(2)}/late.json": json_lines(2),
            f"a b/{ago(9)}/late.json": json_lines(2),
        },
        {f"a b/{ago(1)}/a.json": json_lines(3), "a b/tmp/a.json": json_lines(4)},
        {
            f"a b/{ago(1)}/old/a.json": json_lines(5),
            "a b/2024-02-30/a.json": json_lines(6),
        },
    ]
    for files in file_batches:
        root = write_tree(tmp_path / "input", files)
        for backdated_file in tmp_path.glob("input/*/*/late.json"):
            os.utime(backdated_file, (0, 1e9))
        pack_files(warehouse, root)
        for job in (minute_files.ingest_files, minute_files.track_last_seen):
            run_available(
                spark, job(warehouse, stream_files(spark, warehouse.packed_files))
            )
    assert rows(
        warehouse.counted_usage.read(), "client", "event_date", "n_events"
    ) == multiset(
        ("a b", ago(366), 1), ("a b", ago(9), 1), ("a b", ago(2), 2), ("a b", ago(1), 1)
    )
    state = minute_files.live_last_seen(warehouse).read()
    assert rows(state, "user_id", "last_seen") == multiset((2, ago(2)), (3, ago(1)))
    assert rows(warehouse.quarantine.read(), "path") == multiset(
        (f"a b/{ago(2)}/a.json",)
    )


def test_reset_checkpoint_raises(spark, warehouse):
    events = make_df(spark, [make_event()])
    table = warehouse.deliveries
    table.append(events, Batch("job", 3, events).receipt)
    with pytest.raises(RuntimeError, match="older than its tables"):
        Batch("job", 0, events).is_new_to(table)
