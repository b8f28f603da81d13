"""DuckDB reference SQL for the daily job and its individual steps."""

from tallyspan.queries.inputs_sql import (
    AS_OF,
    CSV_SNAPSHOTS,
    LOCAL_DATE,
    RUN_AT,
    USAGE_COLUMNS,
    WINDOWS,
    json_id_sql,
    local_time_sql,
    minute_event_ctes,
    results_sql,
    measures_sql,
    join_time_zone_sql,
)

_ROLLED_YEAR = f"""{minute_event_ctes()}, {CSV_SNAPSHOTS},
rolled AS (
    SELECT client, event_date, {USAGE_COLUMNS}, ts, 'snapshot' AS origin
    FROM snapshot_rows JOIN chosen USING (snapshot) WHERE event_date < to_date
    UNION ALL
    SELECT client, event_date, {USAGE_COLUMNS}, ts, 'file'
    FROM file_events WHERE event_date >= coalesce((SELECT to_date FROM chosen), event_date)
)"""

DAILY_RUN = f"WITH {_ROLLED_YEAR} {results_sql('rolled')}"

DAILY_RUN_COLD_START = f"WITH {minute_event_ctes()} {results_sql('file_events')}"

DAILY_RUN_LOCAL_TIME = f"""
WITH {minute_event_ctes()},
local_events AS (
    SELECT client, zone, {LOCAL_DATE} AS event_date, {USAGE_COLUMNS} FROM {join_time_zone_sql("file_events")}
)
{results_sql("local_events", f"CAST({local_time_sql(RUN_AT)} AS DATE)")}
"""

DAILY_RUN_INCREMENTAL = results_sql(f"usage_events WHERE arrived_at < {RUN_AT}")

REBUILD_YEAR = f"""
WITH {minute_event_ctes()}
SELECT concat({AS_OF} - 365, '-', {AS_OF}) AS snapshot, client, event_date, {USAGE_COLUMNS}, ts
FROM file_events WHERE event_date >= {AS_OF} - 365 AND event_date < {AS_OF}
"""

ROLL_YEAR_FORWARD = f"""
WITH {_ROLLED_YEAR}
SELECT * FROM rolled WHERE event_date >= {AS_OF} - 365 AND event_date < {AS_OF}
"""

ANALYZE_ALL_CLIENTS = results_sql("usage_events")

SINGLE_DAY_USAGE = f"""
WITH {minute_event_ctes()},
one_day AS (FROM file_events WHERE event_date = DATE '2024-10-29')
{measures_sql("one_day", "client, event_date")}
"""

CATCH_UP_MISSED_RUNS = results_sql("usage_events", f"{AS_OF} - unnest([0, 1, 2, 3, 4])")

EXPORT_RESULTS_CSV = f"""
SELECT concat_ws('/', client, 'results', as_of, measure, days_back) AS folder,
    client, measure, days_back, count(*) AS n_rows, CAST(sum(n) AS BIGINT) AS total
FROM ({ANALYZE_ALL_CLIENTS}) GROUP BY ALL
"""

YEAR_FIELD_BREAKDOWN = f"""
WITH RECURSIVE {minute_event_ctes()},
year AS MATERIALIZED (
    SELECT row_number() OVER () AS event, client, {json_id_sql("user_id")} AS user_id, document
    FROM documents WHERE document IS NOT NULL AND {AS_OF} - event_date BETWEEN 1 AND 365
), nodes AS (
    SELECT event, []::UBIGINT[] AS place, []::VARCHAR[] AS field, document::JSON AS node FROM year
    UNION ALL
    SELECT event, list_append(place, child.id),
        if(json_type(node) = 'OBJECT', list_append(field, child.key), field), child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    QUALIFY child.id = max(child.id) OVER (PARTITION BY event, place, child.key)
), leaves AS (
    SELECT *, CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        ELSE 'number' END AS json_type, node ->> '$' AS text
    FROM nodes JOIN year USING (event)
    WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
        AND field[1] NOT IN ('account_id', 'user_id', 'module', 'activity', 'ts')
)
SELECT client, field, json_type, if(json_type = 'number', NULL, text) AS value,
    count(DISTINCT event) AS n_events, count(DISTINCT user_id) AS n_users,
    min(if(json_type = 'number', text, NULL)::DOUBLE) AS min_number,
    max(if(json_type = 'number', text, NULL)::DOUBLE) AS max_number
FROM leaves GROUP BY ALL
"""

DELIVER_AS_WRITTEN_REPORTS = f"""
WITH {minute_event_ctes()}, {WINDOWS},
strictly_inside AS (
    FROM file_events JOIN windows ON event_date > {AS_OF} - days_back AND event_date < {AS_OF}
), records AS (
    SELECT client, days_back, 'activities' AS measure, count(DISTINCT activity) AS n
    FROM strictly_inside GROUP BY client, days_back, {USAGE_COLUMNS}
    UNION ALL
    SELECT client, days_back, unnest(['modules', 'uniques']),
        unnest([count(DISTINCT module), count(DISTINCT user_id)])
    FROM strictly_inside GROUP BY client, days_back, account_id, user_id
), expected AS (
    SELECT client, days_back, unnest(['activities', 'modules', 'uniques']) AS measure,
        bool_or(path LIKE '%/%/%' AND {AS_OF} - event_date BETWEEN 0 AND days_back) AS has_days
    FROM paths, windows WHERE regexp_matches(path, '^[^/]+/') GROUP BY client, days_back
)
SELECT client, measure, days_back,
    CASE WHEN count(n) > 0 THEN 'written' WHEN has_days THEN 'empty' ELSE 'no_days' END AS status,
    if(count(n) > 0, concat_ws('/', client, 'results', {AS_OF}, measure, days_back), NULL)
        AS folder,
    count(n) AS n_rows, coalesce(sum(n), 0)::BIGINT AS total
FROM expected LEFT JOIN records USING (client, measure, days_back)
GROUP BY client, measure, days_back, has_days
"""
