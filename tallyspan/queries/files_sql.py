"""DuckDB reference SQL for the minute file and CSV snapshot queries."""

from tallyspan.queries.inputs_sql import AS_OF, CSV_SNAPSHOTS, minute_event_ctes

READ_MINUTE_FILES = f"WITH {minute_event_ctes()} SELECT * FROM file_events"

QUARANTINE_CORRUPT_DOCUMENTS = f"""
WITH {minute_event_ctes()}
SELECT path, client, event_date, count(document) AS n_events, count(*) - n_events AS n_corrupt,
    CASE n_events WHEN 0 THEN 'refused' ELSE 'damaged' END AS status
FROM documents GROUP BY path, client, event_date HAVING n_corrupt > 0
"""

COMPACT_MINUTE_FILES = f"""
WITH {minute_event_ctes()},
sizes AS (
    SELECT client, event_date, count(*) AS n_files, CAST(sum(strlen(content)) AS BIGINT) AS n_bytes
    FROM event_files GROUP BY ALL
), corrupt AS (
    SELECT client, event_date, count(*) AS n_corrupt
    FROM documents WHERE document IS NULL GROUP BY ALL
), stored AS (
    SELECT client, event_date, count(*) AS n_events, count(DISTINCT user_id) AS n_users
    FROM file_events GROUP BY ALL
)
SELECT client, event_date, n_files, n_bytes, coalesce(n_corrupt, 0) AS n_corrupt,
    coalesce(n_events, 0) AS n_events, coalesce(n_users, 0) AS n_users
FROM sizes LEFT JOIN corrupt USING (client, event_date) LEFT JOIN stored USING (client, event_date)
"""

SCHEMA_DRIFT_REPORT = f"""
WITH {minute_event_ctes()},
numbered AS (SELECT *, row_number() OVER () AS event FROM documents WHERE document IS NOT NULL),
members AS (
    SELECT client, event_date, member.key AS field,
        CASE arg_max(member.type, member.id)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number'
        END AS json_type
    FROM numbered, json_each(document) AS member
    GROUP BY client, event_date, event, member.key
), client_days AS (
    SELECT client, count(DISTINCT event_date) AS client_days FROM numbered GROUP BY client
)
SELECT client, field, json_type, count(*) AS n_events,
    min(event_date) AS first_date, max(event_date) AS last_date,
    count(DISTINCT event_date) AS n_days, max(client_days) - n_days AS n_days_absent
FROM members JOIN client_days USING (client) GROUP BY client, field, json_type
"""

LIST_CLIENTS = f"""
WITH {minute_event_ctes()}
SELECT client, count(*) AS n_files, count(*) FILTER (is_event_file) AS n_event_files,
    min(event_date) FILTER (is_event_file) AS first_date,
    max(event_date) FILTER (is_event_file) AS last_date,
    client IN (SELECT client FROM tenants) AS registered
FROM paths WHERE client <> '' AND contains(path, '/') GROUP BY client
"""

LIST_DAY_FOLDERS = f"""
WITH {minute_event_ctes()}
SELECT client, event_date, count(*) FILTER (is_event_file) AS n_files,
    max(arrived_at) FILTER (is_event_file) AS last_arrival
FROM paths
WHERE client <> '' AND path LIKE '%/%/%' AND event_date BETWEEN {AS_OF} - 365 AND {AS_OF}
GROUP BY ALL
"""

LIST_REJECTED_FOLDERS = f"""
WITH {minute_event_ctes()}
SELECT client, split_part(path, '/', 2) AS folder, count(*) AS n_files
FROM paths WHERE client <> '' AND path LIKE '%/%/%' AND event_date IS NULL GROUP BY ALL
"""

MINUTE_FILE_GAPS = f"""
WITH {minute_event_ctes()},
named AS (
    SELECT client, event_date, split_part(path, '/', 3) AS name FROM event_files
    WHERE regexp_matches(name, '^([01][0-9]|2[0-3])-[0-5][0-9]')
), minutes AS (
    SELECT client, event_date, try_cast(name[1:2] AS INT) * 60 + try_cast(name[4:5] AS INT) AS m,
        count(*) AS n_files
    FROM named GROUP BY ALL
), gaps AS (
    SELECT *, lead(m, 1, 1440) OVER (PARTITION BY client, event_date ORDER BY m) - m - 1 AS gap
    FROM (FROM minutes UNION SELECT client, event_date, -1, 0 FROM minutes)
)
SELECT client, event_date, CAST(count(*) - 1 AS INT) AS n_minutes,
    CAST(count(*) FILTER (n_files > 1) AS INT) AS n_shared_minutes, max(gap) AS longest_gap,
    first(m + 1 ORDER BY gap DESC, m) FILTER (gap > 0) AS gap_start
FROM gaps GROUP BY ALL
"""

IMPORT_CSV_SNAPSHOTS = f"""
WITH {CSV_SNAPSHOTS}
SELECT * FROM snapshot_rows WHERE snapshot IN (SELECT snapshot FROM finished)
"""

SNAPSHOT_CATALOG = f"""
WITH {CSV_SNAPSHOTS},
folders AS (
    SELECT snapshot, from_date, to_date, bool_or(file = '_SUCCESS') AS finished,
        count(DISTINCT file) FILTER (is_csv) AS n_files
    FROM snapshot_files GROUP BY ALL
)
SELECT snapshot, from_date, to_date, finished, n_files,
    count(*) FILTER (is_row) AS n_rows, count(*) FILTER (NOT is_row) AS n_malformed,
    snapshot IN (SELECT snapshot FROM chosen) AS chosen
FROM folders LEFT JOIN parsed_lines USING (snapshot)
GROUP BY snapshot, from_date, to_date, finished, n_files
"""

_RECONCILE_COLUMNS = (
    "client, event_date, account_id, user_id, nullif(module, ''), nullif(activity, '')"
)

RECONCILE_SNAPSHOT = f"""
WITH {minute_event_ctes()}, {CSV_SNAPSHOTS},
saved AS (
    SELECT DISTINCT {_RECONCILE_COLUMNS} FROM snapshot_rows JOIN chosen USING (snapshot)
    WHERE event_date >= from_date AND event_date < to_date
), raw AS (
    SELECT DISTINCT {_RECONCILE_COLUMNS}
    FROM file_events JOIN chosen ON event_date >= from_date AND event_date < to_date
), tagged AS (
    SELECT client, event_date, 'snapshot' AS kind FROM saved
    UNION ALL SELECT client, event_date, 'raw' FROM raw
    UNION ALL SELECT client, event_date, 'missing' FROM (FROM raw EXCEPT FROM saved)
    UNION ALL SELECT client, event_date, 'extra' FROM (FROM saved EXCEPT FROM raw)
)
SELECT client, event_date,
    count(*) FILTER (kind = 'snapshot') AS n_snapshot, count(*) FILTER (kind = 'raw') AS n_raw,
    count(*) FILTER (kind = 'missing') AS n_missing, count(*) FILTER (kind = 'extra') AS n_extra
FROM tagged GROUP BY ALL HAVING n_missing + n_extra > 0
"""
