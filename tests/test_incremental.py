"""Test incremental runs from saved state, backfills and restatement of published results."""

import pytest

from tallyspan.operators.measures import compute_all_measures
from tallyspan.plans import incremental, results
from tallyspan.plans.incremental import get_run_cutoff
from tests.helpers import (
    AS_OF,
    SimulatedCrash,
    ago,
    multiset,
    make_event,
    make_df,
    rows,
    stopping_at,
)


def test_second_run_needs_only_state_and_new_events(spark, warehouse):
    early_arrival = get_run_cutoff(ago(2))
    old_events = [
        make_event(366, user_id=2),
        make_event(5),
        make_event(0, arrived_at=early_arrival),
    ]
    old_events += [make_event(1, user_id=3, arrived_at=early_arrival)]
    new_events = [
        make_event(1, user_id=4),
        make_event(40, user_id=5, arrived_at=get_run_cutoff(ago(1))),
    ]
    late_events = [make_event(1, user_id=6, arrived_at=get_run_cutoff(AS_OF))]
    incremental.run_incremental(warehouse, make_df(spark, old_events), ago(1))

    batch_df = make_df(spark, new_events + late_events)
    with pytest.raises(SimulatedCrash), stopping_at(2):
        incremental.run_incremental(warehouse, batch_df, AS_OF)
    for _ in range(2):
        published_df = incremental.run_incremental(warehouse, batch_df, AS_OF)
        assert rows(published_df) == rows(
            compute_all_measures(make_df(spark, old_events + new_events), AS_OF)
        )
    assert warehouse.run_state.read([AS_OF]).filter("user_id = 2").isEmpty()
    assert warehouse.results.partitions() == [str(ago(1)), str(AS_OF)]


def test_daily_state_merge_is_idempotent(spark, warehouse):
    history = [
        make_event(366, user_id=1),
        make_event(366, user_id=2),
        make_event(9, user_id=None),
    ]
    previous_rows = rows(
        incremental.save_last_seen(warehouse, make_df(spark, history), ago(1))
    )
    batch_df = make_df(spark, [make_event(1, user_id=2), make_event(1, user_id=3)])
    for _ in range(2):
        state_df = incremental.advance_last_seen(warehouse, batch_df, AS_OF)
        assert rows(state_df, "user_id", "last_seen", "change") == multiset(
            (2, ago(1), "updated"), (3, ago(1), "inserted"), (None, ago(9), "kept")
        )
    assert rows(warehouse.last_seen.read([ago(1)])) == previous_rows


def test_past_date_can_be_rerun_until_its_state_expires(spark, warehouse):
    def run_batch(age):
        batch_df = make_df(spark, [make_event(age + 1, user_id=age)])
        return rows(incremental.run_incremental(warehouse, batch_df, ago(age), 30))

    published_by_age = {age: run_batch(age) for age in range(9, -1, -1)}
    assert run_batch(7) == published_by_age[7]

    incremental.expire_states(warehouse, first_repeatable=ago(1))
    assert warehouse.run_state.partitions() == [str(ago(age)) for age in (2, 1, 0)]
    assert run_batch(1) == published_by_age[1]
    with pytest.raises(LookupError, match=f"state of {ago(8)}"):
        run_batch(7)
    assert rows(warehouse.results.read([ago(7)])) == published_by_age[7]


def test_direct_parquet_read_has_no_duplicates_after_crash_and_reruns(spark, warehouse):
    events_df = make_df(spark, [make_event(2), make_event(2, client="other")])
    results.publish_measures(warehouse, events_df, ago(1))
    with pytest.raises(SimulatedCrash), stopping_at(1):
        results.publish_measures(warehouse, events_df, AS_OF)
    for _ in range(2):
        results.publish_measures(warehouse, events_df, AS_OF)
    parquet_df = spark.read.parquet(f"{warehouse.root}/results/data")
    assert rows(parquet_df, *warehouse.results.columns) == rows(
        warehouse.results.read()
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_restates_only_accounts_with_late_events_regardless_of_broadcast_threshold(
    spark, warehouse, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("tallyspan.joins.MAX_BROADCAST_ROWS", max_broadcast_rows)
    results.publish_measures(
        warehouse, make_df(spark, [make_event(client="other")]), AS_OF, 7
    )
    original_folders = warehouse.results.folders()
    run_at = get_run_cutoff(AS_OF)
    events_df = make_df(
        spark, [make_event(account_id=1, arrived_at=run_at), make_event(account_id=2)]
    )
    assert set(
        rows(results.restate(warehouse, events_df, AS_OF, run_at, 7), "account_id")
    ) == {(1,)}
    assert set(original_folders) < set(warehouse.results.folders())


def test_advance_last_seen_rejects_invalid_run_dates(spark, warehouse):
    incremental.save_last_seen(warehouse, make_df(spark, [make_event(2)]), ago(1))
    with pytest.raises(ValueError, match="later than every merged date"):
        incremental.advance_last_seen(warehouse, make_df(spark, [make_event(0)]), AS_OF)
    with pytest.raises(ValueError, match="no last-seen state earlier"):
        incremental.advance_last_seen(
            warehouse, make_df(spark, [make_event(3)]), ago(2)
        )


def test_rerun_overwrites_only_its_run_date_partition(spark, warehouse):
    events_df = make_df(spark, [make_event(2)])
    previous_rows = rows(results.publish_measures(warehouse, events_df, ago(1)))
    results.publish_measures(warehouse, events_df, AS_OF)
    results.publish_measures(warehouse, events_df, AS_OF, 1)
    assert rows(warehouse.results.read()) == previous_rows


def test_backfill_resumes_from_first_incomplete_date(spark, warehouse):
    events_df = make_df(
        spark, [make_event(age, user_id=age % 2) for age in (0, 1, 2, 3)]
    )
    with pytest.raises(SimulatedCrash), stopping_at(4):
        results.catch_up(warehouse, events_df, ago(3), AS_OF)
    assert warehouse.results.partitions() == [str(ago(3)), str(ago(2))]
    committed_folders = warehouse.results.folders()

    backfilled_df = results.catch_up(warehouse, events_df, ago(3), AS_OF)
    assert warehouse.results.folders([ago(3), ago(2)]) == committed_folders
    assert rows(backfilled_df) == sum(
        (rows(compute_all_measures(events_df, ago(n))) for n in range(4)), multiset()
    )


def test_restated_table_matches_full_recomputation(spark, warehouse):
    run_at = get_run_cutoff(AS_OF)
    on_time_events = [
        make_event(9),
        make_event(9, account_id=2),
        make_event(9, account_id=None),
    ]
    late_events = [
        make_event(2, arrived_at=run_at),
        make_event(9, account_id=None, user_id=2, arrived_at=run_at),
    ]
    results.publish_measures(warehouse, make_df(spark, on_time_events), AS_OF)
    events_df = make_df(spark, on_time_events + late_events)

    assert not results.restate(warehouse, events_df, AS_OF, run_at).isEmpty()
    assert results.restate(warehouse, events_df, AS_OF, run_at).isEmpty()
    assert rows(warehouse.results.read()) == rows(
        compute_all_measures(events_df, AS_OF)
    )


def test_unpublished_results_cannot_be_restated(spark, warehouse):
    with pytest.raises(LookupError):
        results.restate(
            warehouse, make_df(spark, [make_event()]), AS_OF, get_run_cutoff(AS_OF)
        )
