"""DuckDB SQL queries for the expected final output of the streaming jobs."""

from tallyspan.queries.inputs_sql import (
    AS_OF,
    LOCAL_DATE,
    USAGE_COLUMNS,
    local_time_sql,
    minute_event_ctes,
    results_sql,
    join_time_zone_sql,
)

STREAM_INGEST_MINUTE_FILES = f"""
WITH {minute_event_ctes()}
SELECT client, event_date, {USAGE_COLUMNS}, count(*) AS n_events FROM file_events GROUP BY ALL
"""

STREAM_LAST_SEEN = f"""
WITH {minute_event_ctes()}
SELECT client, {USAGE_COLUMNS}, max(event_date) AS last_seen FROM file_events
GROUP BY ALL HAVING last_seen >= (SELECT max(event_date) - 364 FROM file_events)
"""

STREAM_USAGE_MEASURES = results_sql("usage_events")

STREAM_DROP_REDELIVERED = f"""
SELECT client, event_date, {USAGE_COLUMNS}, ts, props, min(arrived_at) AS arrived_at
FROM usage_events GROUP BY ALL
"""

STREAM_HOURLY_MODULE_USERS = """
SELECT client, module, date_trunc('hour', ts) AS hour_start,
    count(DISTINCT user_id) AS n_users, count(DISTINCT activity) AS n_activities
FROM usage_events WHERE ts IS NOT NULL GROUP BY ALL
"""

STREAM_CLOSE_LOCAL_DAYS = f"""
WITH dated AS (
    SELECT client, user_id, {LOCAL_DATE} AS local_date,
        {local_time_sql("arrived_at")} >= local_date + INTERVAL 27 HOUR AS is_late
    FROM {join_time_zone_sql("usage_events")}
)
SELECT client, local_date, count(DISTINCT user_id) FILTER (NOT is_late) AS n_users_at_close,
    count(DISTINCT user_id) AS n_users_final, count(*) FILTER (is_late) AS n_late
FROM dated GROUP BY ALL
"""

STREAM_SILENT_ACCOUNT_ALERTS = f"""
WITH days AS (
    SELECT client, account_id, event_date,
        lead(event_date) OVER (PARTITION BY client, account_id ORDER BY event_date) AS resumed_on
    FROM usage_events WHERE account_id IS NOT NULL AND event_date < {AS_OF}
)
SELECT client, account_id, event_date + 1 AS silent_from,
    CAST(coalesce(resumed_on, {AS_OF}) - silent_from AS INT) AS n_days, resumed_on
FROM days WHERE n_days >= 14
"""
