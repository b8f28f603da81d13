"""Test report boundary conditions on small synthetic inputs with hand-computed results."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tallyspan.plans import screening
from tallyspan.queries import files, measures, reports, stores
from tallyspan.sources.csv_snapshots import CSV_FIELDS
from tallyspan.sources.tables import TABLE_SCHEMAS, table_path
from tests.helpers import AS_OF, ago, multiset, make_event, make_df, json_lines, rows

START = datetime(2024, 11, 3, 23, 45)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a predefined query on the given events and other tables."""

    def run_query(query, usage_events=(), **tables):
        for name, records in {"usage_events": usage_events, **tables}.items():
            table = make_df(spark, records, TABLE_SCHEMAS[name]).toArrow()
            pq.write_table(table, table_path(tmp_path, name))
        return query(spark, str(tmp_path))

    return run_query


def minutes_after_start(minutes):
    return START + timedelta(minutes=minutes)


def week(df):
    """Return the seven-day window's rows without the client and days_back columns."""
    return rows(df.filter("days_back = 7").drop("client", "days_back"))


def test_session_continues_across_gap_of_exactly_thirty_minutes(ask):
    records = [
        make_event(ts=minutes_after_start(0)),
        make_event(ts=minutes_after_start(30), module="n", account_id=2, activity=None),
    ]
    records += [
        make_event(ts=minutes_after_start(60) + ONE_MICROSECOND, module=None),
        make_event(ts=None),
        make_event(user_id=None),
    ]
    assert rows(
        ask(reports.user_sessions, records).drop("client", "user_id")
    ) == multiset(
        (minutes_after_start(0), minutes_after_start(30), 2, 1),
        (
            minutes_after_start(60) + ONE_MICROSECOND,
            minutes_after_start(60) + ONE_MICROSECOND,
            0,
            1,
        ),
    )


def test_transitions_allow_thirty_minute_gap_and_break_ties_by_name(ask):
    visits = [
        (minutes_after_start(0), "b"),
        (minutes_after_start(0), "B"),
        (minutes_after_start(30), "c"),
        (minutes_after_start(60) + ONE_MICROSECOND, "d"),
    ]
    records = [make_event(ts=ts, module=name) for ts, name in visits * 2]
    records += [
        make_event(user_id=2, ts=minutes_after_start(n), module=name)
        for n, name in enumerate("bbd")
    ]
    assert rows(ask(reports.module_transitions, records).drop("client")) == multiset(
        ("B", "b", 1, 1, 1.0), ("b", "c", 1, 1, 0.5), ("b", "d", 1, 1, 0.5)
    )


def test_funnel_requires_increasing_timestamps_within_time_limit_and_window(ask):
    paths = {
        1: [
            (1, minutes_after_start(-40), "open"),
            (1, minutes_after_start(0), "open"),
            (1, minutes_after_start(9), "edit"),
        ],
        2: [
            (1, minutes_after_start(0), "open"),
            (1, minutes_after_start(1), "edit"),
            (1, minutes_after_start(30) + ONE_MICROSECOND, "save"),
        ],
        3: [
            (1, minutes_after_start(0), "open"),
            (1, minutes_after_start(0), "edit"),
            (1, minutes_after_start(1), "save"),
        ],
        4: [
            (1, minutes_after_start(0), "open"),
            (8, minutes_after_start(1), "edit"),
            (1, minutes_after_start(2), "save"),
        ],
    }
    paths[1].append((1, minutes_after_start(30), "save"))
    records = [
        make_event(age, user_id=user_id, ts=ts, activity=name)
        for user_id, path in paths.items()
        for age, ts, name in path
    ]
    funnel_df = ask(reports.activity_funnel, records)
    assert week(funnel_df) == multiset(
        ("m", 1, "open", 4, 1.0), ("m", 2, "edit", 2, 0.5), ("m", 3, "save", 1, 0.25)
    )
    assert rows(funnel_df.filter("days_back = 14"), "step", "n_users") == multiset(
        (1, 4), (2, 3), (3, 2)
    )


def test_flags_users_with_over_sixty_actions_per_minute_as_automated(spark, warehouse):
    start_ts = datetime(2024, 11, 3, 23, 59, 30)
    timestamps = [start_ts + timedelta(seconds=n) for n in range(61)]
    human_events = [make_event(ts=ts) for ts in timestamps * 2] + [
        make_event(user_id=None),
        make_event(user_id=3, ts=None),
    ]
    bot_events = [
        make_event(user_id=2, ts=ts)
        for ts in [*timestamps[:-1], timestamps[-1] - ONE_MICROSECOND, None]
    ]
    for _ in range(2):
        users_df = screening.screen_automated_users(
            warehouse, make_df(spark, human_events + bot_events)
        )
    assert rows(users_df.drop("client")) == multiset(
        (1, 60, start_ts, False, 122, 0),
        (2, 61, start_ts, True, 0, 62),
        (3, 0, None, False, 1, 0),
    )
    for outcome, expected in (
        (screening.KEPT, human_events),
        (screening.EXCLUDED, bot_events),
    ):
        assert rows(screening.screened_events(warehouse, outcome)) == rows(
            make_df(spark, expected)
        )


def test_rolling_counts_include_user_from_next_day_until_window_ends(ask):
    history_df = ask(
        reports.rolling_unique_users, [make_event(40, account_id=None)]
    ).drop("client")
    assert rows(history_df) == multiset(
        (None, ago(39), 1, 1, 1, 1.0),
        *((None, ago(age), 0, 1, 1, 0.0) for age in range(33, 39)),
        *((None, ago(age), 0, 0, 1, 0.0) for age in range(10, 33)),
    )


def test_periods_have_no_gap_or_overlap(ask):
    ages_by_user = {1: [7, 8], 2: [7], 3: [1], 4: [14], 5: [15], 6: [0], None: [2]}
    records = [
        make_event(age, user_id=user_id)
        for user_id, ages in ages_by_user.items()
        for age in ages
    ]
    assert week(ask(reports.period_over_period, records)) == multiset(
        (1, 3, 2, 1, 2, 1, 0.5)
    )


def test_cohorts_begin_on_monday(ask):
    sunday, monday = 9, 8
    records = [
        make_event(sunday),
        make_event(monday),
        make_event(15, user_id=2),
        make_event(0, user_id=2),
    ]
    cohorts_df = ask(
        reports.cohort_retention, [*records, make_event(monday, user_id=3)]
    ).drop("client")
    assert rows(cohorts_df) == multiset(
        (ago(15), 0, 2, 2, 1.0), (ago(15), 1, 1, 2, 0.5), (ago(monday), 0, 1, 1, 1.0)
    )


def test_longest_streak_breaks_ties_by_earliest_start(ask):
    records = [make_event(age) for age in (0, 1, 2, 4, 364, 365, 366)] + [
        make_event(2, user_id=2)
    ]
    assert rows(ask(reports.user_activity_streaks, records).drop("client")) == multiset(
        (1, 5, 1, 2, ago(365), 2), (2, 1, 2, 1, ago(2), 0)
    )


def test_rollup_counts_distinct_users_and_keeps_null_groups(ask):
    records = [
        make_event(),
        make_event(account_id=None, module=None, activity="b"),
        make_event(8, user_id=2),
    ]
    assert week(ask(reports.usage_rollup, records)) == multiset(
        ("client", None, None, 1, 2),
        *[("account", 1, None, 1, 1), ("account", None, None, 1, 1)],
        *[("module", None, "m", 1, 1), ("module", None, None, 1, 1)],
        *[("account_module", 1, "m", 1, 1), ("account_module", None, None, 1, 1)],
    )


def test_adoption_counts_users_with_null_module_as_active(ask):
    records = [
        make_event(),
        make_event(user_id=2, module=None),
        make_event(account_id=None),
        make_event(user_id=None),
    ]
    assert week(ask(reports.module_adoption, records)) == multiset(
        (1, "m", 1, 2, 0.5, 0.5), (None, "m", 1, 1, 1.0, 0.5)
    )


def test_module_is_abandoned_when_last_used_over_thirty_days_ago(ask):
    records = [
        make_event(30, module="kept"),
        make_event(31),
        make_event(0),
        make_event(366, module="forgotten"),
    ]
    records += [make_event(365, account_id=2), make_event(40, account_id=None)]
    assert rows(ask(reports.abandoned_modules, records).drop("client")) == multiset(
        (1, "m", ago(31), 31, 1, True), (2, "m", ago(365), 365, 1, False)
    )


def test_module_count_distribution_includes_users_with_zero_modules(ask):
    records = [
        make_event(),
        make_event(module="M"),
        make_event(account_id=None),
        make_event(user_id=2, module=None),
    ]
    records += [make_event(user_id=3), make_event(user_id=None)]
    assert week(ask(reports.module_count_distribution, records)) == multiset(
        (0, 1, 0.25, 0.25), (1, 2, 0.5, 0.75), (2, 1, 0.25, 1.0)
    )


def test_device_is_parsed_only_from_top_level_json_string(ask):
    props = [
        '{"device":"web"}',
        '{"device":5}',
        '{"a":{"device":"web"}}',
        '{"device":"web"',
        None,
    ]
    records = [make_event(user_id=n, props=text) for n, text in enumerate(props)]
    records += [make_event(user_id=0, account_id=None, props='{"device":""}')]
    assert week(ask(reports.unique_users_by_device, records)) == multiset(
        ("web", 1, 1), ("", 1, 0), (None, 4, 1)
    )


def test_top_activities_break_ties_by_code_point(ask):
    records = [make_event(activity=name) for name in "abcdefghijZz"] + [
        make_event(user_id=2, activity="z")
    ]
    assert week(ask(reports.top_activities, records)) == multiset(
        ("m", 1, "z", 2),
        *(("m", rank, name, 1) for rank, name in enumerate("Zabcdefgh", 2)),
    )


def test_top_users_rank_by_modules_then_activities_then_id(ask):
    records = [make_event(user_id=n) for n in range(1, 8)] + [
        make_event(30, user_id=7, module="n")
    ]
    records += [
        make_event(user_id=6, module=None),
        make_event(31, user_id=5, module="n"),
    ]
    assert rows(
        ask(reports.top_users_per_account, records).drop("client", "account_id")
    ) == multiset(
        (1, 7, 2, 2, 2),
        (2, 6, 1, 2, 1),
        (3, 1, 1, 1, 1),
        (4, 2, 1, 1, 1),
        (5, 3, 1, 1, 1),
    )


def test_stat_requests_use_half_open_windows_and_match_null_account(ask):
    records = [
        make_event(0),
        make_event(3),
        make_event(3, user_id=2),
        make_event(4, user_id=3),
        make_event(account_id=None),
    ]
    request_params = [
        (1, AS_OF, 3),
        (1, ago(3), 9999),
        (None, AS_OF, 1),
        (9, AS_OF, 1),
        (1, AS_OF, 0),
    ]
    requests = [
        (n, "acme", *params) for n, params in enumerate([*request_params, (1, None, 1)])
    ]
    assert rows(
        ask(measures.answer_stat_requests, records, stat_requests=requests)
    ) == multiset(
        *[
            (0, True, 2, 1, 1),
            (1, True, 1, 1, 1),
            (2, True, 1, 1, 1),
            (3, True, 0, 0, 0),
        ],
        *[(4, False, None, None, None), (5, False, None, None, None)],
    )


def test_account_to_run_date_join_is_salted(ask, capsys):
    requests = [(1, "acme", 1, AS_OF, 9)]
    ask(measures.answer_stat_requests, [make_event()], stat_requests=requests).explain()
    (join_line,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "isnull(next_date" in line
    )
    assert "salt" in join_line


def test_account_report_averages_over_non_null_users_in_thirty_day_window(ask):
    records = [
        make_event(30),
        make_event(30, module=None),
        make_event(3, user_id=2),
        make_event(user_id=None),
    ]
    report_df = ask(
        measures.account_window_report, [*records, make_event(31, account_id=None)]
    )
    assert rows(report_df.drop("client")) == multiset(
        (1, 0, 1, 1, 1, 2, 2, 2, 2, 1.0, 1.5),
        (None, 0, 0, 0, 0, 0, 1, 1, 1, None, None),
    )


def test_adhoc_sql_keeps_null_account(ask):
    records = [make_event(account_id=None), make_event(31, account_id=None, user_id=2)]
    assert rows(ask(measures.analyst_adhoc_sql, records)) == multiset(
        ("acme", None, 1, 2, 2, ago(1), 0.5)
    )


def test_events_arriving_at_or_after_3am_next_day_are_late(ask):
    cutoff = datetime(2024, 11, 5, 3)
    records = [
        make_event(module=None, arrived_at=ts)
        for ts in (cutoff - ONE_MICROSECOND, cutoff)
    ]
    records += [
        make_event(module="", ts=datetime(2024, 11, 5)),
        make_event(user_id=None, ts=None),
    ]
    assert rows(ask(reports.event_quality_report, records)) == multiset(
        ("acme", ago(1), 4, 1, 0, 1, 2, 0, 1, 1, 1)
    )


def test_windows_end_on_previous_day_in_client_time_zone(ask):
    tenants = [("acme", "America/Denver"), ("idle", "Mars/Base")]
    records = [
        make_event(ts=datetime(2024, 11, 4, 7) - ONE_MICROSECOND),
        make_event(ts=datetime(2024, 11, 4, 7)),
    ]
    coverage_df = ask(reports.window_coverage, records, tenants=tenants)
    assert week(coverage_df) == multiset(
        ("America/Denver", ago(1), ago(8), 1, False), ("UTC", AS_OF, ago(7), 0, True)
    )


def test_repeated_dst_hour_is_grouped_as_one_hour(ask):
    timestamps = [
        datetime(2024, 11, 3, 7, 30),
        datetime(2024, 11, 3, 8, 30),
        datetime(2024, 10, 27, 7),
    ]
    records = [make_event(ts=ts) for ts in timestamps]
    tenants = [("acme", "America/Denver")]
    profile_df = ask(reports.local_hour_profile, records, tenants=tenants)
    assert rows(profile_df) == multiset(("acme", 7, 1, 1, 2))


def test_reports_reason_for_each_utc_fallback(ask):
    tenants = [("a", None), ("b", "utc+1"), ("c", "Asia/Tokyo"), ("idle", None)]
    records = [make_event(client=name) for name in "abcd"]
    assert rows(ask(stores.clients_without_zone, records, tenants=tenants)) == multiset(
        ("a", None, "no zone"),
        ("b", "utc+1", "unknown zone"),
        ("d", None, "not registered"),
    )


def test_affinity_uses_ninety_day_lookback(ask):
    records = [
        make_event(90, module="a"),
        make_event(module="B"),
        make_event(91, module="c"),
    ]
    records += [make_event(user_id=2, module="a"), make_event(user_id=3, module="c")]
    assert rows(ask(reports.module_affinity, records)) == multiset(
        ("acme", "B", "a", 1, 2, 1, 0.5, 1.5)
    )


@pytest.mark.parametrize(
    ("n_users", "expected"), [(20, [("acme", ["m", "n"], 2, 0.1)]), (21, [])]
)
def test_frequent_module_sets_require_at_least_ten_percent_support(
    ask, n_users, expected
):
    records = [make_event(user_id=n) for n in range(n_users)]
    records += [make_event(user_id=n, module="n") for n in (0, 1)]
    records += [make_event(client="tiny", module=name) for name in "mn"]
    assert ask(reports.frequent_module_sets, records).collect() == expected


def test_longest_file_gap_breaks_ties_by_earliest_start(ask):
    file_names = ["08-00.a", "08-00.b", "16-01", "24-00", ".04-00"]
    minute_files = [(f"acme/{ago(1)}/{name}", START, "") for name in file_names]
    gaps_df = ask(
        files.minute_file_gaps,
        minute_files=[*minute_files, (f"acme/{ago(2)}/00-00", START, "")],
    )
    assert rows(gaps_df.drop("client")) == multiset(
        (ago(1), 2, 1, 480, 0), (ago(2), 1, 0, 1439, 1)
    )


def test_classifies_folders_as_client_day_or_rejected(ask):
    paths = [f"acme/{ago(age)}/a" for age in (-1, 0, 365, 366)]
    paths += [
        f"acme/{ago(5)}/.a",
        "acme/2024-02-30/a",
        "acme/tmp/x/y",
        "new/a",
        "loose",
        "/a/b",
    ]
    tables = {
        "minute_files": [(path, START, "") for path in paths],
        "tenants": [("acme", None)],
    }
    assert rows(ask(files.list_clients, **tables)) == multiset(
        ("acme", 7, 4, ago(366), ago(-1), True), ("new", 1, 0, None, None, False)
    )
    assert rows(ask(files.list_day_folders, **tables).drop("client")) == multiset(
        (AS_OF, 1, START), (ago(365), 1, START), (ago(5), 0, None)
    )
    assert rows(ask(files.list_rejected_folders, **tables)) == multiset(
        ("acme", "2024-02-30", 1), ("acme", "tmp", 1)
    )


def test_selects_and_reconciles_longest_of_latest_complete_snapshots(ask):
    long_span, short_span, incomplete_span = (
        f"{ago(start)}-{ago(end)}" for start, end in [(9, 2), (5, 2), (9, 1)]
    )
    lines = [
        ",".join(CSV_FIELDS),
        *(f"1,a,,,{user_id},,acme,{ago(3)}" for user_id in (1, 1, 2)),
        "",
    ]
    snapshot_lines = [
        (f"{long_span}/a.csv", n, line) for n, line in enumerate(lines, 1)
    ]
    snapshot_lines += [(f"{name}/_SUCCESS", 0, "") for name in (long_span, short_span)]
    snapshot_lines += [(f"{incomplete_span}/a.csv", 0, "")]
    catalog_df = ask(files.snapshot_catalog, snapshot_lines=snapshot_lines)
    assert rows(catalog_df.drop("from_date", "to_date")) == multiset(
        (long_span, True, 1, 3, 1, True),
        (short_span, True, 0, 0, 0, False),
        (incomplete_span, False, 1, 0, 0, False),
    )
    raw_files = [
        (f"acme/{ago(age)}/a", START, json_lines(1, 3, 4, module="")) for age in (2, 3)
    ]
    diff_df = ask(files.reconcile_snapshot, minute_files=raw_files)
    assert rows(diff_df) == multiset(("acme", ago(3), 2, 3, 2, 1))
