"""Tests that store updates are idempotent and modify only the affected partitions."""

from datetime import datetime

import pytest

from tallyspan import schemas
from tallyspan.plans import incremental, removal, stores, summaries
from tallyspan.sources.tables import TABLE_SCHEMAS
from tallyspan.storage.housekeeping import list_obsolete_folders
from tests.helpers import (
    AS_OF,
    SimulatedCrash,
    ago,
    multiset,
    make_event,
    make_df,
    json_lines,
    rows,
    stopping_at,
)


def test_rebuilding_client_day_preserves_other_partitions(spark, warehouse):
    store = warehouse.daily_usage
    events = [make_event(1), make_event(2), make_event(1, client="other")]
    stores.build_daily_usage(warehouse, make_df(spark, events))
    folders_before = store.folders([ago(2)])
    for _ in range(2):
        stores.build_daily_usage(
            warehouse, make_df(spark, [make_event(1, user_id=2)] * 2)
        )
    assert rows(store.read(), "client", "event_date", "user_id") == multiset(
        ("acme", ago(1), 2), ("acme", ago(2), 1), ("other", ago(1), 1)
    )
    assert store.folders([ago(2)]) == folders_before


def test_reading_client_day_prunes_other_partitions(spark, warehouse, capsys):
    clients = ["b", "", "a/b%20=:[1]", "007"]
    events = [make_event(1, client=name) for name in clients] + [make_event(2)]
    stores.build_daily_usage(warehouse, make_df(spark, events))
    for client in clients:
        partition_df = warehouse.daily_usage.read_folders([(ago(1), client)])
        assert (rows(partition_df, "client"), len(partition_df.inputFiles())) == (
            multiset((client,)),
            1,
        )
    warehouse.daily_usage.read().filter("client = 'b'").explain("formatted")
    assert (
        "= b)"
        in capsys.readouterr().out.partition("PartitionFilters:")[2].splitlines()[0]
    )


def list_partition_files(table, client):
    return sorted(
        file for file in table.read().inputFiles() if f"/client={client}/" in file
    )


def test_file_change_preserves_other_clients_files_for_same_date(spark, warehouse):
    original_records = [
        (f"{client}/{ago(1)}/a", None, json_lines(1)) for client in ("acme", "other")
    ]
    files = make_df(spark, original_records, schemas.MINUTE_FILE)
    store = warehouse.counted_usage.table
    stores.build_counted_usage(warehouse, files)
    files_before = list_partition_files(store, "other")
    change_record = (1, f"acme/{ago(1)}/a", datetime(2024, 11, 5), json_lines(2))
    changes = make_df(spark, [change_record], TABLE_SCHEMAS["file_changes"])
    stores.apply_file_changes(warehouse, files, changes)
    assert rows(store.read(), "client", "user_id") == multiset(
        ("acme", 2), ("other", 1)
    )
    assert list_partition_files(store, "other") == files_before != []


def test_erasure_preserves_other_clients_files_and_applies_to_direct_reads(
    spark, warehouse
):
    events = [make_event(), make_event(user_id=2), make_event(client="other")]
    store = warehouse.daily_usage
    stores.build_daily_usage(warehouse, make_df(spark, events))
    files_before = list_partition_files(store, "other")
    requests = make_df(spark, [(1, "acme", 1)], TABLE_SCHEMAS["erasure_requests"])
    removal.erase_users(warehouse, requests, AS_OF)
    assert list_partition_files(store, "other") == files_before != []
    direct_read_df = spark.read.parquet(f"{store.root}/data")
    assert rows(direct_read_df, "client", "user_id") == multiset(
        ("acme", 2), ("other", 1)
    )
    (obsolete_folder,) = list_obsolete_folders(warehouse)
    assert "/daily_usage/_replaced/" in obsolete_folder


def test_reprocessing_raw_day_preserves_rows_from_other_days(spark, warehouse):
    tenants = make_df(spark, [("acme", "Asia/Tokyo")], TABLE_SCHEMAS["tenants"])
    utc_evening_event = make_event(2, user_id=2, ts=datetime(2024, 11, 3, 20))
    stores.merge_local_usage(
        warehouse,
        make_df(spark, [utc_evening_event, make_event(1), make_event(9)]),
        tenants,
    )
    store = warehouse.local_daily_usage
    folders_before = store.folders([ago(9)])

    stores.merge_local_usage(
        warehouse, make_df(spark, [make_event(1), make_event(1, user_id=3)]), tenants
    )
    assert rows(store.read([ago(1)]), "user_id") == multiset((1,), (2,), (3,))
    assert store.folders([ago(9)]) == folders_before


def test_local_usage_deduplication_scans_only_matching_client(spark, warehouse):
    tenants = make_df(spark, [], TABLE_SCHEMAS["tenants"])
    store = warehouse.local_daily_usage
    stores.merge_local_usage(
        warehouse,
        make_df(spark, [make_event(1), make_event(1, client="other")]),
        tenants,
    )
    events = [make_event(user_id=user_id, local_date=ago(1)) for user_id in (1, 2)]
    missing_df = store.missing(make_df(spark, events, store.schema))
    assert rows(missing_df, "client", "user_id") == multiset(("acme", 2))
    assert missing_df.inputFiles() == list_partition_files(store, "acme") != []


def test_merge_late_events_is_idempotent(spark, warehouse):
    stores.build_daily_usage(
        warehouse, make_df(spark, [make_event(1), make_event(2, module=None)])
    )
    folders_before = warehouse.daily_usage.folders([ago(1)])
    late_events = make_df(
        spark,
        [
            make_event(2, module=None),
            make_event(2, module=""),
            make_event(2, module=""),
        ],
    )
    assert rows(stores.merge_late_events(warehouse, late_events)) == multiset(
        ("acme", ago(2), 3, 1, 1, 2)
    )
    assert rows(stores.merge_late_events(warehouse, late_events)) == multiset(
        ("acme", ago(2), 3, 2, 0, 2)
    )
    assert warehouse.daily_usage.folders([ago(1)]) == folders_before


def test_file_changes_are_idempotent_and_drop_emptied_partitions(spark, warehouse):
    original_records = [
        (f"acme/{ago(age)}/a", None, json_lines(age)) for age in (1, 2, 3)
    ]
    files = make_df(spark, original_records, schemas.MINUTE_FILE)
    changed_at = datetime(2024, 11, 5)
    change_records = [
        (1, f"acme/{ago(1)}/a", changed_at, None),
        (2, f"acme/{ago(1)}/a", changed_at, json_lines(7, 7)),
        (3, f"acme/{ago(2)}/a", changed_at, None),
    ]
    stores.build_counted_usage(warehouse, files)
    store = warehouse.counted_usage
    folders_before = store.table.folders([ago(3)])
    for _ in range(2):
        changes = make_df(spark, change_records, TABLE_SCHEMAS["file_changes"])
        stores.apply_file_changes(warehouse, files, changes)
        assert rows(store.read(), "user_id", "n_events") == multiset((7, 2), (3, 1))
    assert store.table.partitions() == [str(ago(3)), str(ago(1))]
    assert store.table.folders([ago(3)]) == folders_before


def test_retention_is_idempotent_and_does_not_rewrite_data(spark, warehouse):
    store = warehouse.deliveries
    store.replace(make_df(spark, [make_event(age) for age in (-1, 365, 366)]))
    retained_folders = store.folders([ago(-1), ago(365)])
    assert rows(
        removal.apply_retention(store, AS_OF).filter("expired"), "n_after"
    ) == multiset((0,))
    first_run_manifest = store.manifest()
    assert removal.apply_retention(store, AS_OF).filter("expired").isEmpty()
    assert (store.manifest(), sorted(store.folders())) == (
        first_run_manifest,
        sorted(retained_folders),
    )


@pytest.mark.parametrize("step", [2, 3])
def test_erasure_retry_after_crash_deletes_from_store_and_state(spark, warehouse, step):
    events = [
        make_event(2),
        make_event(2, account_id=2),
        make_event(3, user_id=None),
        make_event(4, client="other"),
    ]
    stores.build_daily_usage(warehouse, make_df(spark, events))
    incremental.save_last_seen(warehouse, make_df(spark, events), ago(1))
    folders_before = warehouse.daily_usage.folders([ago(3)])
    request_records = [
        (1, "acme", 1),
        (2, "acme", 1),
        (3, "acme", None),
        (4, "acme", 9),
    ]
    requests = make_df(spark, request_records, TABLE_SCHEMAS["erasure_requests"])

    with pytest.raises(SimulatedCrash), stopping_at(step):
        removal.erase_users(warehouse, requests, AS_OF)
    removal.erase_users(warehouse, requests, AS_OF)
    for table in (warehouse.daily_usage, warehouse.last_seen):
        assert rows(table.read(), "client", "user_id") == multiset(
            ("acme", None), ("other", 1)
        )
    log = removal.erasure_log(warehouse).read()
    assert rows(log, "request_id", "n_rows") == multiset((1, 2), (2, 2), (3, 0), (4, 0))
    assert warehouse.daily_usage.folders([ago(3)]) == folders_before


def test_summaries_are_replaced_per_client_and_period(spark, warehouse):
    for summarise in (
        summaries.summarise_account_days,
        summaries.summarise_module_months,
    ):
        events = make_df(
            spark, [make_event(1), make_event(60), make_event(1, client="other")]
        )
        files_before = list_partition_files(summarise(warehouse, events), "other")
        table = summarise(warehouse, make_df(spark, [make_event(1, user_id=2)]))
        assert rows(table.read(), "client") == multiset(
            ("acme",), ("acme",), ("other",)
        )
        assert list_partition_files(table, "other") == files_before != []
