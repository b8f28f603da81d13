"""Schema definitions and column lists.

Each client has accounts, whose users perform activities in modules. IDs are scoped to a client,
so every key starts with `client`. Timestamps are stored as TIMESTAMP_NTZ values in UTC.
"""

USAGE_KEY = ("client", "account_id", "user_id", "module", "activity")
DAILY_USAGE_COLUMNS = (
    "client",
    "event_date",
    "account_id",
    "user_id",
    "module",
    "activity",
)
EVENT_COLUMNS = (*DAILY_USAGE_COLUMNS, "ts")
EVENT_DEDUP_KEY = (*EVENT_COLUMNS, "props")
RESULT_KEY = (
    "client",
    "as_of",
    "measure",
    "days_back",
    "account_id",
    "user_id",
    "module",
)

USAGE_FIELDS = "account_id BIGINT, user_id BIGINT, module STRING, activity STRING"
DAILY_USAGE = f"client STRING, event_date DATE, {USAGE_FIELDS}"
COUNTED_USAGE = f"{DAILY_USAGE}, n_events BIGINT"
EVENT = f"{DAILY_USAGE}, ts TIMESTAMP_NTZ"
FULL_EVENT = f"{EVENT}, further_fields STRING"
DELIVERY = f"{EVENT}, props STRING, arrived_at TIMESTAMP_NTZ"
LAST_SEEN = f"client STRING, as_of DATE, {USAGE_FIELDS}, last_seen DATE, change STRING"
MINUTE_FILE = "path STRING, arrived_at TIMESTAMP_NTZ, content STRING"
RESULT = (
    "client STRING, as_of DATE, measure STRING, days_back INT, "
    "account_id BIGINT, user_id BIGINT, module STRING, n BIGINT"
)
