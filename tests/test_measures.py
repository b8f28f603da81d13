"""Test measures against hand-computed results and check their physical plans."""

from datetime import date, datetime

import pytest

from tallyspan.operators import legacy_reports, local_time, measures
from tallyspan.operators.last_seen import build_state, compute_measures_from_state
from tallyspan.operators.trends import detect_usage_anomalies
from tallyspan.plans.views import register_events
from tallyspan.sources.tables import TABLE_SCHEMAS, read_table
from tallyspan.storage.scratch import checkpoint_to_scratch
from tests.helpers import AS_OF, ago, multiset, make_event, make_df, rows


@pytest.fixture(scope="module")
def events(spark):
    return make_df(
        spark,
        [
            make_event(1),
            make_event(1),
            make_event(3, activity="b"),
            make_event(4, module="n"),
            make_event(1, user_id=2, activity=None),
            make_event(7, account_id=2),
            make_event(0, user_id=3),
            make_event(1, account_id=None, user_id=None),
            make_event(1, client="other"),
            make_event(365, user_id=5),
            make_event(366, user_id=6),
        ],
    )


def test_windows_include_start_date_and_exclude_run_date(events):
    users_df = measures.compute_measure(
        events, measures.UNIQUES, AS_OF, [1, 7, 364, 365]
    )
    assert rows(
        users_df.filter("client = 'acme'"), "account_id", "days_back", "n_users"
    ) == multiset(
        *[(1, 1, 2), (1, 7, 2), (1, 364, 2), (1, 365, 3)],
        *[(2, 7, 1), (2, 364, 1), (2, 365, 1)],
        *[(None, 1, 0), (None, 7, 0), (None, 364, 0), (None, 365, 0)],
    )


def test_nulls_are_grouped_but_not_counted(events):
    results_df = measures.compute_all_measures(events, AS_OF, 7).filter(
        "client = 'acme' AND account_id = 1"
    )
    assert rows(results_df, "measure", "user_id", "module", "n") == multiset(
        ("activities", 1, "m", 2),
        ("activities", 1, "n", 1),
        ("activities", 2, "m", 0),
        ("modules", 1, None, 2),
        ("modules", 2, None, 1),
        ("uniques", None, None, 2),
    )


@pytest.mark.parametrize("measure", measures.MEASURES, ids=lambda measure: measure.name)
def test_measure_from_state_matches_direct_computation(events, measure):
    from_state_df = measures.select_measure(
        compute_measures_from_state(build_state(events, AS_OF)), measure
    )
    assert rows(from_state_df) == rows(measures.compute_measure(events, measure, AS_OF))


@pytest.mark.parametrize("windows", [0, [7, -1], []])
def test_rejects_windows_shorter_than_one_day(events, windows):
    with pytest.raises(ValueError, match="one day or longer"):
        measures.compute_all_measures(events, AS_OF, windows)


def test_legacy_windows_exclude_both_bounds(events):
    users_df = legacy_reports.user_list(events, AS_OF, [1, 7, 8]).filter(
        "account_id = 2"
    )
    assert rows(users_df) == multiset(("acme", 8, 1, 1, 2))


def test_events_view_supports_legacy_column_names(spark, events):
    register_events(events.filter("client = 'acme' AND account_id = 1"))
    module_counts_df = spark.sql(
        "SELECT user_id, count(DISTINCT module) FROM analytics "
        "WHERE date >= :since AND to_date < :until GROUP BY user_id",
        {"since": str(ago(4)), "until": AS_OF},
    )
    assert rows(module_counts_df) == multiset((1, 2), (2, 1))


def test_local_dates_respect_daylight_saving_time(spark):
    tenants_df = make_df(
        spark, [("acme", "America/New_York"), ("odd", "PST")], TABLE_SCHEMAS["tenants"]
    )
    dst_ts = datetime(2024, 11, 3, 4, 30)
    standard_ts = datetime(2024, 11, 4, 4, 30)
    records = [
        make_event(ts=dst_ts),
        make_event(ts=standard_ts),
        make_event(9, ts=None),
        make_event(client="odd", ts=standard_ts),
    ]
    localized_df = local_time.with_local_date(make_df(spark, records), tenants_df)
    assert rows(localized_df, "ts", "zone", "local_date") == multiset(
        (dst_ts, "America/New_York", date(2024, 11, 3)),
        (standard_ts, "America/New_York", date(2024, 11, 3)),
        (None, "America/New_York", ago(9)),
        (standard_ts, "UTC", date(2024, 11, 4)),
    )


def test_day_exactly_at_anomaly_threshold_is_not_flagged(spark):
    weekly_users = {1: [6, 1, 3, 1, 3, 1, 3, 1, 3], 2: [7, 1, 3, 1, 3, 1, 3, 1, 3]}
    records = [
        make_event(1 + 7 * week, account_id=account_id, user_id=user_id)
        for account_id, counts in weekly_users.items()
        for week, n_users in enumerate(counts)
        for user_id in range(n_users)
    ]
    anomalies_df = detect_usage_anomalies(make_df(spark, records), AS_OF)
    assert rows(anomalies_df) == multiset(("acme", 2, ago(1), 7, 2.0, 1.0, "spike"))


def test_all_measures_share_one_pruned_scan(spark, sample_tables, capsys):
    results_df = measures.compute_all_measures(
        read_table(spark, sample_tables, "usage_events"), AS_OF
    )
    results_df.collect()
    results_df.explain("formatted")
    plan = capsys.readouterr().out
    final_plan = plan.partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1
    assert not any(
        node in final_plan for node in ("Expand", "Join", "Python", "SortAggregate")
    )
    assert (
        "GreaterThanOrEqual(event_date,2023-11-06), LessThan(event_date,2024-11-05)"
        in plan
    )
    assert "props" not in plan


def test_measures_from_state_shuffle_once_per_measure(events, capsys):
    results_df = compute_measures_from_state(
        checkpoint_to_scratch(build_state(events, AS_OF))
    )
    results_df.collect()
    results_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (final_plan.count("Scan ExistingRDD"), final_plan.count("- Exchange ")) == (
        1,
        3,
    )


def test_counts_never_decrease_as_window_grows(spark, awkward_tables):
    results_df = measures.compute_all_measures(
        read_table(spark, awkward_tables, "usage_events"), AS_OF
    )
    previous_counts = {}
    for row in results_df.orderBy("days_back").collect():
        group_key = (row.client, row.measure, row.account_id, row.user_id, row.module)
        assert row.n >= previous_counts.get(group_key, 0)
        previous_counts[group_key] = row.n
    assert results_df.filter("days_back = 365").count() == len(previous_counts)
