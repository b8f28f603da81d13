"""DuckDB reference SQL for the usage measures and analyst reports."""

from tallyspan.queries.inputs_sql import AS_OF, WINDOWED_EVENTS, measures_sql

_STRICT_WINDOW_EVENTS = f"windowed WHERE event_date > {AS_OF} - days_back"

ACTIVITIES_PER_USER = f"""
WITH {WINDOWED_EVENTS}
SELECT client, {AS_OF} AS as_of, days_back, account_id, user_id, module,
    count(DISTINCT activity) AS n_activities
FROM windowed GROUP BY ALL
"""

MODULES_PER_USER = f"""
WITH {WINDOWED_EVENTS}
SELECT client, {AS_OF} AS as_of, days_back, account_id, user_id, count(DISTINCT module) AS n_modules
FROM windowed GROUP BY ALL
"""

UNIQUE_USERS = f"""
WITH {WINDOWED_EVENTS}
SELECT client, {AS_OF} AS as_of, days_back, account_id, count(DISTINCT user_id) AS n_users
FROM windowed GROUP BY ALL
"""

ACTIVITIES_AS_WRITTEN = f"""
WITH {WINDOWED_EVENTS}
SELECT client, days_back, count(DISTINCT activity) AS n_activities, user_id, account_id, activity
FROM {_STRICT_WINDOW_EVENTS} GROUP BY client, days_back, account_id, user_id, module, activity
"""

MODULES_AS_WRITTEN = f"""
WITH {WINDOWED_EVENTS}
SELECT client, days_back, count(DISTINCT module) AS n_modules, user_id, account_id
FROM {_STRICT_WINDOW_EVENTS} GROUP BY ALL
"""

UNIQUE_USERS_AS_WRITTEN = f"""
WITH {WINDOWED_EVENTS}
SELECT client, days_back, count(DISTINCT user_id) AS n_users, user_id, account_id
FROM {_STRICT_WINDOW_EVENTS} GROUP BY ALL
"""

MEASURES_SINCE = f"""
WITH since AS (
    SELECT *, DATE '2024-10-01' AS since_date FROM usage_events WHERE event_date >= since_date
)
{measures_sql("since", "client, since_date")}
"""

ANSWER_STAT_REQUESTS = """
WITH requests AS (
    SELECT *, coalesce(as_of IS NOT NULL AND days_back >= 1, false) AS valid FROM stat_requests
)
SELECT request_id, valid,
    CASE WHEN valid THEN count(DISTINCT user_id) END AS n_users,
    CASE WHEN valid THEN count(DISTINCT module) END AS n_modules,
    CASE WHEN valid THEN count(DISTINCT activity) END AS n_activities
FROM requests AS r LEFT JOIN usage_events AS e
    ON e.client = r.client AND e.account_id IS NOT DISTINCT FROM r.account_id
    AND as_of - event_date BETWEEN 1 AND days_back
GROUP BY request_id, valid
"""

_USERS_BY_WINDOW = ", ".join(
    f"count(DISTINCT user_id) FILTER (age <= {days_back}) AS users_{days_back}"
    for days_back in (1, 3, 7, 14, 30, 90, 180, 365)
)

ACCOUNT_WINDOW_REPORT = f"""
WITH year AS (
    SELECT *, {AS_OF} - event_date AS age, age <= 30 AND user_id IS NOT NULL AS averaged
    FROM usage_events WHERE age BETWEEN 1 AND 365
)
SELECT client, account_id, {_USERS_BY_WINDOW},
    count(DISTINCT (user_id, module)) FILTER (averaged AND module IS NOT NULL)
        / nullif(users_30, 0) AS mean_modules_30,
    count(DISTINCT (user_id, module, activity)) FILTER (averaged AND activity IS NOT NULL)
        / nullif(users_30, 0) AS mean_activities_30
FROM year GROUP BY client, account_id
"""

ANALYST_ADHOC_SQL = f"""
SELECT client, account_id,
    count(DISTINCT user_id) FILTER (event_date >= {AS_OF} - 30) AS monthly_users,
    count(DISTINCT user_id) AS yearly_users, count(*) AS n_events, max(event_date) AS last_active,
    monthly_users / nullif(yearly_users, 0) AS active_share
FROM usage_events WHERE {AS_OF} - event_date BETWEEN 1 AND 365
GROUP BY client, account_id
"""
