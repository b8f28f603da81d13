"""Test that approximate queries stay within their documented error bounds."""

from math import ceil, floor

import duckdb
import pytest

from tallyspan.queries import estimates, measures_sql
from tallyspan.queries.inputs_sql import AS_OF
from tests.awkward_tables import write_empty_tables
from tests.helpers import connect_duckdb


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write groups whose user and activity cardinality is too high for sketches to be exact."""
    folder = write_empty_tables(tmp_path_factory.mktemp("crowded"))
    duckdb.sql(f"""
        SELECT 'acme' AS client, {AS_OF} - CAST(n % 97 AS INT) AS event_date, n % 2 AS account_id,
            CAST(hash(n) % 150000 AS BIGINT) AS user_id, 'm' || n % 3 AS module,
            'a' || floor(pow(300000, (hash(-n) % 1000003) / 1000003)) AS activity,
            CAST(event_date AS TIMESTAMP) AS ts,
            ts + to_microseconds(CAST(hash(n + 1) % 1e10 AS BIGINT)) AS arrived_at
        FROM range(600000) AS numbers(n)
    """).write_parquet(f"{folder}/usage_events.parquet")
    return folder


@pytest.fixture(
    params=["large_tables", "crowded_tables", "awkward_tables", "empty_tables"]
)
def tables(request):
    return request.getfixturevalue(request.param)


def index_by_key(records, n_values=1):
    values_by_key = {
        tuple(record[:-n_values]): tuple(record[-n_values:]) for record in records
    }
    assert len(values_by_key) == len(records)
    return values_by_key


def assert_close_counts(estimated, exact):
    estimated, exact = index_by_key(estimated.collect()), index_by_key(exact.fetchall())
    assert estimated.keys() == exact.keys()
    errors = [
        (abs(estimated[key][0] - n_exact), n_exact) for key, (n_exact,) in exact.items()
    ]
    assert all(
        error <= (max(2, 0.1 * n_exact) if n_exact else 0) for error, n_exact in errors
    )
    relative_errors = [error / n_exact for error, n_exact in errors if n_exact]
    assert sum(relative_errors) <= 0.02 * len(relative_errors)


def test_unique_users(spark, tables):
    exact = connect_duckdb(tables).sql(measures_sql.UNIQUE_USERS)
    assert_close_counts(estimates.approx_unique_users(spark, tables), exact)


def test_rolling_module_users(spark, tables):
    exact = connect_duckdb(tables).sql(f"""
        WITH users AS (
            SELECT client, module, user_id, list(DISTINCT event_date) AS days
            FROM usage_events GROUP BY ALL
        ), latest AS (
            SELECT client, module, user_id, {AS_OF} - CAST(n AS INT) AS as_of,
                list_max(list_filter(days, lambda day: day < {AS_OF} - CAST(n AS INT))) AS last_seen
            FROM users, range(365) AS runs(n)
        )
        SELECT client, module, as_of, days_back, count(DISTINCT user_id)
        FROM latest JOIN (VALUES (30), (365)) AS windows(days_back)
            ON as_of - last_seen <= days_back
        GROUP BY ALL
    """)
    assert_close_counts(estimates.approx_rolling_module_users(spark, tables), exact)


def test_returning_users(spark, tables):
    month_pairs = connect_duckdb(tables).sql(f"""
        WITH months AS (
            SELECT client, module, CAST(date_trunc('month', event_date) AS DATE) AS month,
                list(DISTINCT user_id) AS users
            FROM usage_events WHERE user_id IS NOT NULL AND event_date < {AS_OF} GROUP BY ALL
        )
        SELECT a.client, a.module, a.month, len(list_intersect(a.users, b.users)) AS n_both,
            len(a.users) + len(b.users) - n_both
        FROM months AS a JOIN months AS b ON a.client = b.client
            AND a.module IS NOT DISTINCT FROM b.module AND a.month = b.month + INTERVAL 1 MONTH
    """)
    exact = index_by_key(month_pairs.fetchall(), 2)
    estimated = index_by_key(
        estimates.approx_returning_users(spark, tables).collect(), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (n_intersection, n_union) in exact.items():
        approx_intersection, approx_union = estimated[key]
        assert 0 <= approx_intersection <= approx_union
        assert max(
            abs(approx_intersection - n_intersection), abs(approx_union - n_union)
        ) <= max(2, 0.1 * n_union)


def test_frequent_activities(spark, tables):
    counts = connect_duckdb(tables).sql(f"""
        SELECT client, activity, count(*), sum(count(*)) OVER (PARTITION BY client)
        FROM usage_events WHERE activity IS NOT NULL AND {AS_OF} - event_date BETWEEN 1 AND 365
        GROUP BY client, activity
    """)
    exact = index_by_key(counts.fetchall(), 2)
    estimated = index_by_key(
        estimates.approx_frequent_activities(spark, tables).collect(), 2
    )
    assert estimated.keys() >= {
        key for key, (n, total) in exact.items() if n >= 0.005 * total
    }
    for key, (approx_events, n_total) in estimated.items():
        n_events, total = exact[key]
        assert n_total == total
        assert n_events >= 0.004 * total
        assert abs(approx_events - n_events) <= 0.001 * total


def test_arrival_delays(spark, tables):
    monthly_delays = connect_duckdb(tables).sql("""
        SELECT client, CAST(date_trunc('month', event_date) AS DATE),
            list(epoch_us(arrived_at) - epoch_us(ts))
        FROM usage_events WHERE ts IS NOT NULL GROUP BY ALL
    """)
    exact = index_by_key(monthly_delays.fetchall())
    estimated = index_by_key(
        estimates.approx_arrival_delays(spark, tables).collect(), 4
    )
    assert estimated.keys() == exact.keys()
    for key, (n_rows, *quantiles) in estimated.items():
        delays = sorted(micros // 1000 for micros in exact[key][0])
        assert (n_rows, quantiles) == (len(delays), sorted(quantiles))
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(1, floor((q - 0.002) * n_rows))
            max_rank = ceil((q + 0.002) * n_rows)
            assert value in delays[min_rank - 1 : max_rank]
