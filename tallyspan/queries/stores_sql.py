"""DuckDB SQL queries for the expected contents of the stores and state tables after each job."""

from tallyspan.queries.inputs_sql import (
    AS_OF,
    IS_LATE,
    LOCAL_DATE,
    RUN_AT,
    USAGE_COLUMNS,
    minute_event_ctes,
    results_sql,
    join_time_zone_sql,
)

BUILD_DAILY_USAGE = (
    f"SELECT DISTINCT client, event_date, {USAGE_COLUMNS} FROM usage_events"
)

BUILD_LOCAL_DAILY_USAGE = f"""
SELECT DISTINCT client, {LOCAL_DATE} AS local_date, {USAGE_COLUMNS} FROM {join_time_zone_sql("usage_events")}
"""

CLIENTS_WITHOUT_ZONE = """
SELECT DISTINCT e.client, tz,
    CASE WHEN t.client IS NULL THEN 'not registered' WHEN tz IS NULL THEN 'no zone'
        ELSE 'unknown zone' END AS reason
FROM usage_events AS e LEFT JOIN tenants AS t ON t.client = e.client
WHERE tz IS NULL OR tz NOT IN (SELECT name FROM pg_timezone_names())
"""

UPDATE_LAST_SEEN = f"""
SELECT client, {AS_OF} AS as_of, {USAGE_COLUMNS}, max(event_date) AS last_seen,
    CASE WHEN min(event_date) = {AS_OF} - 1 THEN 'inserted'
        WHEN max(event_date) = {AS_OF} - 1 THEN 'updated' ELSE 'kept' END AS change
FROM usage_events WHERE {AS_OF} - event_date BETWEEN 1 AND 366
GROUP BY client, {USAGE_COLUMNS} HAVING last_seen >= {AS_OF} - 365
"""

MEASURES_FROM_LAST_SEEN = results_sql("usage_events")

RETAIN_YEAR = f"""
SELECT client, event_date, count(*) AS n_before,
    count(*) FILTER (event_date >= {AS_OF} - 365) AS n_after, event_date < {AS_OF} - 365 AS expired
FROM usage_events GROUP BY client, event_date
"""

MERGE_LATE_EVENTS = f"""
WITH days AS (
    SELECT client, event_date, count(*) FILTER ({IS_LATE}) AS n_late,
        count(DISTINCT ({USAGE_COLUMNS})) FILTER (NOT {IS_LATE}) AS n_before,
        count(DISTINCT ({USAGE_COLUMNS})) AS n_after
    FROM usage_events GROUP BY ALL
)
SELECT client, event_date, n_late, n_before, n_after - n_before AS n_inserted, n_after
FROM days WHERE n_late > 0
"""

RESTATE_LATE_RESULTS = f"""
WITH both_versions AS (
    SELECT *, n AS before FROM ({results_sql(f"usage_events WHERE arrived_at < {RUN_AT}")})
    UNION ALL BY NAME
    SELECT *, n AS after FROM ({results_sql("usage_events")})
)
SELECT client, measure, days_back, account_id, user_id, module,
    max(before) AS n_published, max(after) AS n_restated
FROM both_versions GROUP BY ALL HAVING n_published IS DISTINCT FROM n_restated
"""

APPLY_FILE_CHANGES = f"""
WITH winners AS (
    SELECT path, content FROM file_changes
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY changed_at DESC, change_id DESC) = 1
), current_files AS (
    SELECT path, content FROM minute_files WHERE path NOT IN (SELECT path FROM winners)
    UNION ALL
    SELECT path, content FROM winners WHERE content IS NOT NULL
), {minute_event_ctes("current_files")}
SELECT client, event_date, {USAGE_COLUMNS}, count(*) AS n_events FROM file_events GROUP BY ALL
"""

ERASE_USERS = f"{BUILD_DAILY_USAGE} ANTI JOIN erasure_requests USING (client, user_id)"

ERASURE_LOG = f"""
SELECT request_id, client, count(event_date) AS n_rows
FROM erasure_requests LEFT JOIN ({BUILD_DAILY_USAGE}) USING (client, user_id) GROUP BY ALL
"""

FILTER_AUTOMATED_USERS = """
WITH actions AS (
    SELECT client, user_id, ts, count(*) OVER (
        PARTITION BY client, user_id ORDER BY epoch_us(ts)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n
    FROM (SELECT DISTINCT client, user_id, ts, module, activity FROM usage_events)
    WHERE ts IS NOT NULL
), peaks AS (
    SELECT client, user_id, max(n) AS peak, first(ts ORDER BY n DESC, ts) AS peak_start
    FROM actions GROUP BY ALL
), users AS (
    SELECT client, user_id, count(*) AS n_rows FROM usage_events
    WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT client, user_id, coalesce(peak, 0) AS peak_actions, peak_start,
    peak_actions > 60 AS automated,
    if(automated, 0, n_rows) AS n_kept, if(automated, n_rows, 0) AS n_set_aside
FROM users LEFT JOIN peaks USING (client, user_id)
"""
