"""DuckDB SQL queries for the reports built on typed events."""

from tallyspan.queries.inputs_sql import (
    AS_OF,
    IS_LATE,
    LOCAL_DATE,
    RUN_AT,
    USAGE_COLUMNS,
    WINDOWED_EVENTS,
    WINDOWS,
    json_string_sql,
    local_time_sql,
    join_time_zone_sql,
)

_IN_YEAR = f"{AS_OF} - event_date BETWEEN 1 AND 365"

EVENT_QUALITY_REPORT = f"""
SELECT client, event_date, count(*) AS n_rows,
    count(*) - count(DISTINCT ({USAGE_COLUMNS}, ts, props)) AS n_redelivered,
    count(*) - count(account_id) AS n_no_account, count(*) - count(user_id) AS n_no_user,
    count(*) - count(module) AS n_no_module, count(*) - count(activity) AS n_no_activity,
    count(*) - count(ts) AS n_no_ts,
    count(*) FILTER (CAST(ts AS DATE) <> event_date) AS n_off_day,
    count(*) FILTER ({IS_LATE}) AS n_late
FROM usage_events GROUP BY ALL
"""

WINDOW_COVERAGE = f"""
WITH {WINDOWS},
clients AS (SELECT client FROM usage_events UNION SELECT client FROM tenants),
ranges AS (
    SELECT client, days_back, zone, CAST({local_time_sql(RUN_AT)} AS DATE) AS as_of,
        as_of - days_back AS from_date
    FROM {join_time_zone_sql("clients")}, windows
), days AS (
    SELECT DISTINCT client, {LOCAL_DATE} AS local_date FROM {join_time_zone_sql("usage_events")}
)
SELECT client, days_back, zone, as_of, from_date,
    count(*) FILTER (local_date >= from_date AND local_date < as_of) AS n_days,
    n_days = 0 AS is_empty
FROM ranges LEFT JOIN days USING (client) GROUP BY client, days_back, zone, as_of, from_date
"""

LOCAL_HOUR_PROFILE = f"""
WITH timed AS (
    SELECT client, user_id, {local_time_sql("ts")} AS local_ts FROM {join_time_zone_sql("usage_events")}
    WHERE {_IN_YEAR} AND ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT client, CAST(isodow(local_ts) AS INT) AS local_weekday,
    CAST(hour(local_ts) AS INT) AS local_hour, count(DISTINCT user_id) AS n_users,
    count(DISTINCT (user_id, CAST(local_ts AS DATE))) AS n_user_days
FROM timed GROUP BY ALL
"""

ROLLING_UNIQUE_USERS = f"""
WITH visits AS (SELECT DISTINCT client, account_id, user_id, event_date FROM usage_events),
seen AS (
    SELECT *, event_date + CAST(age AS INT) AS as_of FROM visits, range(1, 31) AS ages(age)
)
SELECT client, account_id, as_of,
    count(DISTINCT user_id) FILTER (age <= 1) AS users_1,
    count(DISTINCT user_id) FILTER (age <= 7) AS users_7,
    count(DISTINCT user_id) AS users_30, users_1 / nullif(users_30, 0) AS stickiness
FROM seen WHERE as_of BETWEEN {AS_OF} - 364 AND {AS_OF} GROUP BY client, account_id, as_of
"""

PERIOD_OVER_PERIOD = f"""
WITH {WINDOWS},
users AS (
    SELECT client, days_back, account_id, user_id,
        bool_or({AS_OF} - event_date <= days_back) AS now,
        bool_or({AS_OF} - event_date > days_back) AS before
    FROM usage_events JOIN windows ON {AS_OF} - event_date BETWEEN 1 AND 2 * days_back
    WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT client, days_back, account_id,
    count(*) FILTER (now) AS n_current, count(*) FILTER (before) AS n_previous,
    count(*) FILTER (now AND before) AS n_retained,
    n_current - n_retained AS n_gained, n_previous - n_retained AS n_lost,
    (n_current - n_previous) / nullif(n_previous, 0) AS growth
FROM users GROUP BY client, days_back, account_id
"""

COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT DISTINCT client, user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
    FROM usage_events WHERE user_id IS NOT NULL AND event_date < {AS_OF}
), users AS (
    SELECT client, user_id, min(week) AS cohort_week FROM weeks GROUP BY ALL
), cohorts AS (
    SELECT client, cohort_week, count(*) AS cohort_size FROM users GROUP BY ALL
)
SELECT client, cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_since,
    count(*) AS n_users, cohort_size, n_users / cohort_size AS retention
FROM weeks JOIN users USING (client, user_id) JOIN cohorts USING (client, cohort_week)
GROUP BY client, cohort_week, weeks_since, cohort_size
"""

USER_ACTIVITY_STREAKS = f"""
WITH days AS (
    SELECT DISTINCT client, user_id, event_date FROM usage_events
    WHERE user_id IS NOT NULL AND {_IN_YEAR}
), starts AS (
    FROM days EXCEPT SELECT client, user_id, event_date + 1 FROM days
), streaks AS (
    SELECT d.client, d.user_id, s.event_date AS first_day, max(d.event_date) AS last_day,
        CAST(count(*) AS INT) AS length
    FROM days AS d ASOF JOIN starts AS s
        ON s.client = d.client AND s.user_id = d.user_id AND d.event_date >= s.event_date
    GROUP BY ALL
)
SELECT client, user_id, CAST(sum(length) AS INT) AS n_days,
    CAST({AS_OF} - max(last_day) AS INT) AS days_idle, max(length) AS longest_streak,
    first(first_day ORDER BY length DESC, first_day) AS streak_start,
    coalesce(max(length) FILTER (last_day = {AS_OF} - 1), 0) AS current_streak
FROM streaks GROUP BY ALL
"""

ACCOUNT_USAGE_ANOMALIES = f"""
WITH daily AS (
    SELECT client, account_id, event_date, count(DISTINCT user_id) AS n FROM usage_events
    WHERE account_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT client, account_id,
        CAST(unnest(range(min(event_date), {AS_OF}, INTERVAL 1 DAY)) AS DATE) AS event_date
    FROM daily GROUP BY client, account_id
), tested AS (
    SELECT client, account_id, event_date, coalesce(n, 0) AS n_users,
        sum(coalesce(n, 0)) OVER earlier AS total,
        8 * sum(coalesce(n * n, 0)) OVER earlier - total * total AS spread,
        abs(8 * n_users - total) - 8 AS excess
    FROM calendar LEFT JOIN daily USING (client, account_id, event_date)
    WINDOW earlier AS (
        PARTITION BY client, account_id, isodow(event_date) ORDER BY event_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 8
)
SELECT client, account_id, event_date, n_users, total / 8 AS baseline,
    sqrt(spread) / 8 AS deviation,
    CASE WHEN 8 * n_users > total THEN 'spike' ELSE 'drop' END AS direction
FROM tested WHERE excess > 0 AND excess * excess > 9 * spread
"""

USAGE_ROLLUP = f"""
WITH {WINDOWED_EVENTS}
SELECT client, days_back,
    ['account_module', 'account', 'module', 'client'][grouping(account_id, module) + 1] AS level,
    account_id, module, count(DISTINCT user_id) AS n_users, count(DISTINCT activity) AS n_activities
FROM windowed GROUP BY client, days_back, CUBE (account_id, module)
"""

MODULE_ADOPTION = f"""
WITH {WINDOWED_EVENTS},
uses AS (
    SELECT DISTINCT client, days_back, account_id, module, user_id
    FROM windowed WHERE user_id IS NOT NULL
)
SELECT DISTINCT client, days_back, account_id, module,
    count(*) OVER (PARTITION BY client, days_back, account_id, module) AS n_users,
    count(DISTINCT user_id) OVER (PARTITION BY client, days_back, account_id) AS account_users,
    n_users / account_users AS adoption,
    count(DISTINCT user_id) OVER (PARTITION BY client, days_back, module)
        / count(DISTINCT user_id) OVER (PARTITION BY client, days_back) AS client_adoption
FROM uses QUALIFY module IS NOT NULL
"""

ABANDONED_MODULES = f"""
SELECT client, account_id, module, max(event_date) AS last_used,
    CAST({AS_OF} - last_used AS INT) AS days_idle, count(DISTINCT user_id) AS n_users,
    max(last_used) OVER (PARTITION BY client, account_id) >= {AS_OF} - 30 AS account_active
FROM usage_events WHERE account_id IS NOT NULL AND {_IN_YEAR}
GROUP BY client, account_id, module QUALIFY module IS NOT NULL AND days_idle > 30
"""

MODULE_COUNT_DISTRIBUTION = f"""
WITH {WINDOWED_EVENTS},
members AS (
    SELECT client, days_back, account_id, user_id, count(DISTINCT module) AS n_modules
    FROM windowed WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT client, days_back, n_modules,
    count(*) OVER (PARTITION BY client, days_back, n_modules) AS n_members,
    n_members / count(*) OVER (PARTITION BY client, days_back) AS share,
    cume_dist() OVER (PARTITION BY client, days_back ORDER BY n_modules) AS cumulative_share
FROM members
"""

UNIQUE_USERS_BY_DEVICE = f"""
WITH {WINDOWED_EVENTS},
parsed AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS document FROM windowed)
SELECT client, days_back, {json_string_sql("document", "device")} AS device,
    count(DISTINCT user_id) AS n_users, count(DISTINCT account_id) AS n_accounts
FROM parsed GROUP BY ALL
"""

TOP_ACTIVITIES = f"""
WITH {WINDOWED_EVENTS},
counts AS (
    SELECT client, days_back, module, activity, count(DISTINCT user_id) AS n_users FROM windowed
    WHERE user_id IS NOT NULL AND module IS NOT NULL AND activity IS NOT NULL GROUP BY ALL
)
SELECT client, days_back, module, CAST(row_number() OVER ranking AS INT) AS place, activity, n_users
FROM counts
WINDOW ranking AS (PARTITION BY client, days_back, module ORDER BY n_users DESC, activity)
QUALIFY place <= 10
"""

TOP_USERS_PER_ACCOUNT = f"""
WITH users AS (
    SELECT client, account_id, user_id, count(DISTINCT module) AS n_modules,
        count(DISTINCT (module, activity)) FILTER (activity IS NOT NULL) AS n_activities,
        count(DISTINCT event_date) AS n_days
    FROM usage_events
    WHERE account_id IS NOT NULL AND user_id IS NOT NULL AND {AS_OF} - event_date BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT client, account_id, CAST(row_number() OVER ranking AS INT) AS place,
    user_id, n_modules, n_activities, n_days
FROM users
WINDOW ranking AS (
    PARTITION BY client, account_id ORDER BY n_modules DESC, n_activities DESC, user_id
)
QUALIFY place <= 5
"""

USER_SESSIONS = """
WITH marked AS (
    SELECT *, ts > lag(ts) OVER timeline + INTERVAL 30 MINUTE AS starts
    FROM usage_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW timeline AS (PARTITION BY client, user_id ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY client, user_id ORDER BY ts) AS session
    FROM marked
)
SELECT client, user_id, min(ts) AS session_start, max(ts) AS session_end,
    count(DISTINCT module) AS n_modules, count(DISTINCT activity) AS n_activities
FROM numbered GROUP BY client, user_id, session
"""

MODULE_TRANSITIONS = """
WITH entries AS (
    SELECT DISTINCT client, user_id, ts, module FROM usage_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND module IS NOT NULL
), moves AS (
    SELECT client, user_id, lag(module) OVER path AS from_module, module AS to_module FROM entries
    WINDOW path AS (PARTITION BY client, user_id ORDER BY ts, module)
    QUALIFY from_module <> to_module AND ts <= lag(ts) OVER path + INTERVAL 30 MINUTE
)
SELECT client, from_module, to_module, count(*) AS n_moves, count(DISTINCT user_id) AS n_users,
    n_moves / sum(n_moves) OVER (PARTITION BY client, from_module) AS share
FROM moves GROUP BY client, from_module, to_module
"""

# PageRank scores are proportional to the visit counts of random walks that start once from each
# activity and stop at the first teleport. Fewer than one in 10^14 walks continues past 200 steps.
ACTIVITY_RANK = """
WITH RECURSIVE entries AS (
    SELECT DISTINCT client, user_id, ts, activity FROM usage_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND activity IS NOT NULL
), moves AS (
    SELECT client, activity, lead(activity) OVER path AS target FROM entries
    WINDOW path AS (PARTITION BY client, user_id ORDER BY ts, activity)
    QUALIFY target <> activity AND lead(ts) OVER path <= ts + INTERVAL 30 MINUTE
), edges AS MATERIALIZED (
    SELECT client, activity, target,
        0.85 * count(*) / sum(count(*)) OVER (PARTITION BY client, activity) AS chance
    FROM moves GROUP BY client, activity, target
), walks AS (
    SELECT DISTINCT client, activity, 0 AS step, CAST(1 AS DOUBLE) AS visits FROM entries
    UNION ALL
    SELECT client, target, step + 1, sum(visits * chance)
    FROM walks JOIN edges USING (client, activity) WHERE step < 200 GROUP BY client, target, step
)
SELECT client, activity, sum(visits) / sum(sum(visits)) OVER (PARTITION BY client) AS score
FROM walks GROUP BY client, activity
"""

_RECENT_USES = f"""uses AS (
    SELECT DISTINCT client, user_id, module FROM usage_events
    WHERE user_id IS NOT NULL AND module IS NOT NULL AND {AS_OF} - event_date BETWEEN 1 AND 90
), clients AS (
    SELECT client, count(DISTINCT user_id) AS client_users FROM uses GROUP BY client
)"""

MODULE_AFFINITY = f"""
WITH {_RECENT_USES},
counted AS (SELECT *, count(*) OVER (PARTITION BY client, module) AS n FROM uses),
pairs AS (
    SELECT client, a.module AS module_a, b.module AS module_b, a.n AS n_a, b.n AS n_b,
        count(*) AS n_both
    FROM counted AS a JOIN counted AS b USING (client, user_id)
    WHERE a.module < b.module GROUP BY ALL
)
SELECT pairs.*, n_both / (n_a + n_b - n_both) AS jaccard,
    n_both * client_users / (n_a * n_b) AS lift
FROM pairs JOIN clients USING (client)
"""

FREQUENT_MODULE_SETS = f"""
WITH RECURSIVE {_RECENT_USES},
subsets AS (
    SELECT client, user_id, [module] AS modules FROM uses
    UNION ALL
    SELECT client, user_id, list_append(modules, module)
    FROM subsets JOIN uses USING (client, user_id) WHERE len(modules) < 4 AND module > modules[-1]
)
SELECT client, modules, count(*) AS n_users, n_users / client_users AS support
FROM subsets JOIN clients USING (client) WHERE len(modules) > 1
GROUP BY client, modules, client_users HAVING n_users >= 2 AND 10 * n_users >= client_users
"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT client, account_id, user_id FROM usage_events
    WHERE account_id IS NOT NULL AND user_id IS NOT NULL AND {_IN_YEAR}
), links AS (
    SELECT DISTINCT client, a.account_id AS reached, b.account_id AS neighbour
    FROM members AS a JOIN members AS b USING (client, user_id)
), chains AS (
    SELECT client, account_id, account_id AS reached FROM members
    UNION
    SELECT client, account_id, neighbour FROM chains JOIN links USING (client, reached)
), accounts AS (
    SELECT client, account_id, min(reached) AS group_id FROM chains GROUP BY ALL
), sizes AS (
    SELECT client, group_id, count(DISTINCT account_id) AS n_accounts,
        count(DISTINCT user_id) AS n_users
    FROM accounts JOIN members USING (client, account_id) GROUP BY ALL
)
SELECT * FROM accounts JOIN sizes USING (client, group_id)
"""

ACTIVITY_FUNNEL = f"""
WITH {WINDOWED_EVENTS},
timed AS (
    SELECT *, (client, days_back, module, user_id) AS visitor FROM windowed
    WHERE user_id IS NOT NULL AND module IS NOT NULL AND ts IS NOT NULL
), chains AS (
    SELECT o.client, o.days_back, o.module, o.user_id,
        max(CASE WHEN s.ts IS NOT NULL THEN 3 WHEN e.ts IS NOT NULL THEN 2 ELSE 1 END) AS reached
    FROM (FROM timed WHERE activity = 'open') AS o
    LEFT JOIN (FROM timed WHERE activity = 'edit') AS e
        ON e.visitor = o.visitor AND e.ts > o.ts AND e.ts <= o.ts + INTERVAL 30 MINUTE
    LEFT JOIN (FROM timed WHERE activity = 'save') AS s
        ON s.visitor = o.visitor AND s.ts > e.ts AND s.ts <= o.ts + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT client, days_back, module, step, activity, count(*) FILTER (reached >= step) AS n_users,
    n_users / count(*) AS conversion
FROM chains, (VALUES (1, 'open'), (2, 'edit'), (3, 'save')) AS steps(step, activity)
GROUP BY client, days_back, module, step, activity
"""
