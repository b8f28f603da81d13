"""Shared DuckDB SQL fragments for raw formats, time zones, lookback windows and measures."""

AS_OF = "DATE '2024-11-05'"
RUN_AT = "TIMESTAMP '2024-11-05 03:00:00'"
USAGE_COLUMNS = "account_id, user_id, module, activity"
IS_LATE = "arrived_at >= event_date + INTERVAL 27 HOUR"

WINDOWS = "windows AS (SELECT unnest([1, 3, 7, 14, 30, 90, 180, 365]) AS days_back)"

WINDOWED_EVENTS = f"""{WINDOWS},
windowed AS (
    SELECT * FROM usage_events
    JOIN windows ON event_date >= {AS_OF} - days_back AND event_date < {AS_OF}
)"""


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses `expr` as a yyyy-MM-dd date, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DATE) END"


def parse_id_sql(expr: str) -> str:
    """Build SQL that parses the digit string `expr` as a 64-bit ID, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '\d+') THEN try_cast({expr} AS BIGINT) END"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses `expr` (ISO 8601 with a zone offset) to UTC, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    utc_timestamp = f"timezone('UTC', try_cast({expr} AS TIMESTAMPTZ))"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {utc_timestamp} END"


def json_string_sql(document: str, field: str) -> str:
    """Build SQL that extracts a top-level JSON field, or null if it is not a string."""
    is_string = f"json_type({document}, '$.{field}') = 'VARCHAR'"
    return f"CASE WHEN {is_string} THEN {document} ->> '{field}' END"


def json_id_sql(field: str) -> str:
    """Build SQL that extracts an integer or digit-string ID from `document`, or null if invalid."""
    value = f"(document ->> '{field}')"
    return f"""CASE WHEN json_type(document, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({value} AS BIGINT) ELSE {parse_id_sql(json_string_sql("document", field))} END"""


def local_time_sql(utc_timestamp: str) -> str:
    """Build SQL that converts a UTC timestamp to local time in the row's `zone`."""
    return f"timezone(zone, timezone('UTC', {utc_timestamp}))"


def join_time_zone_sql(table: str) -> str:
    """Build a subquery that adds each client's `zone` to `table`, defaulting to UTC."""
    return f"""(
    SELECT source.*, coalesce(tz, 'UTC') AS zone
    FROM {table} AS source
    LEFT JOIN (FROM tenants WHERE tz IN (SELECT name FROM pg_timezone_names())) USING (client)
)"""


LOCAL_DATE = f"coalesce(CAST({local_time_sql('ts')} AS DATE), event_date)"


def minute_event_ctes(table: str = "minute_files") -> str:
    """Build the `paths`, `event_files`, `documents` and `file_events` CTEs over `table`."""
    return f"""paths AS (
    SELECT *, split_part(path, '/', 1) AS client,
        {parse_date_sql("split_part(path, '/', 2)")} AS event_date,
        regexp_full_match(path, '[^/]+/[^/]+/[^/._][^/]*') AND event_date IS NOT NULL
            AS is_event_file
    FROM {table}
), event_files AS (
    FROM paths WHERE is_event_file
), texts AS (
    SELECT path, client, event_date, unnest(
        CASE json_type(CASE WHEN json_valid(content) THEN content END)
            WHEN 'OBJECT' THEN [content]
            WHEN 'ARRAY' THEN list_transform(json_extract(content, '$[*]'),
                lambda element: coalesce(CAST(element AS VARCHAR), 'null'))
            ELSE string_split(content, chr(10))
        END) AS text
    FROM event_files
), documents AS (
    SELECT path, client, event_date,
        CASE json_type(CASE WHEN json_valid(text) THEN text END) WHEN 'OBJECT' THEN text END
            AS document
    FROM texts WHERE regexp_matches(text, '\\S')
), file_events AS (
    SELECT path, client, event_date,
        {json_id_sql("account_id")} AS account_id,
        {json_id_sql("user_id")} AS user_id,
        {json_string_sql("document", "module")} AS module,
        {json_string_sql("document", "activity")} AS activity,
        {parse_timestamp_sql(json_string_sql("document", "ts"))} AS ts
    FROM documents WHERE document IS NOT NULL
)"""


CSV_SNAPSHOTS = rf"""snapshot_files AS (
    SELECT *, path[:21] AS snapshot, path[23:] AS file,
        {parse_date_sql("path[:10]")} AS from_date, {parse_date_sql("path[12:21]")} AS to_date,
        regexp_full_match(path[23:], '[^/]*\.csv') AS is_csv
    FROM snapshot_lines
    WHERE path[11] = '-' AND path[22] = '/' AND from_date IS NOT NULL AND to_date IS NOT NULL
), finished AS (
    SELECT DISTINCT snapshot, from_date, to_date FROM snapshot_files WHERE file = '_SUCCESS'
), chosen AS (
    FROM finished WHERE to_date <= {AS_OF} ORDER BY to_date DESC, from_date LIMIT 1
), split_lines AS (
    SELECT snapshot, list_transform(
        regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1),
        lambda field: nullif(
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
    ) AS fields
    FROM snapshot_files WHERE is_csv AND line_no > 1
), parsed_lines AS (
    SELECT snapshot, fields[7] AS client, {parse_date_sql("fields[8]")} AS event_date,
        {parse_id_sql("fields[1]")} AS account_id, {parse_id_sql("fields[5]")} AS user_id,
        fields[3] AS module, fields[2] AS activity, {parse_timestamp_sql("fields[4]")} AS ts,
        len(fields) = 8 AND client IS NOT NULL AND event_date IS NOT NULL AS is_row
    FROM split_lines
), snapshot_rows AS (
    SELECT * EXCLUDE (is_row) FROM parsed_lines WHERE is_row
)"""


def measures_sql(source: str, keys: str) -> str:
    """Build a union of the three measures of `source`, each grouped by `keys` plus its own keys."""
    return f"""
SELECT {keys}, 'activities' AS measure, account_id, user_id, module, count(DISTINCT activity) AS n
FROM {source} GROUP BY {keys}, account_id, user_id, module
UNION ALL
SELECT {keys}, 'modules', account_id, user_id, NULL, count(DISTINCT module)
FROM {source} GROUP BY {keys}, account_id, user_id
UNION ALL
SELECT {keys}, 'uniques', account_id, NULL, NULL, count(DISTINCT user_id)
FROM {source} GROUP BY {keys}, account_id"""


def results_sql(events: str, as_of: str = AS_OF) -> str:
    """Build the results query for `events`; `as_of` is a SQL expression over its columns."""
    return f"""SELECT client, as_of, measure, days_back, account_id, user_id, module, n FROM (
WITH {WINDOWS},
in_windows AS (
    SELECT * FROM (SELECT *, {as_of} AS as_of FROM {events})
    JOIN windows ON event_date >= as_of - days_back AND event_date < as_of
){measures_sql("in_windows", "client, as_of, days_back")}
)"""
