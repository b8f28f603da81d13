"""Small input tables of edge cases. All rows, valid or malformed, are synthetic.

Values come from short lists so that ties, duplicates and nulls are common. Dates fall on window
boundaries, times on the half hour and near DST transitions, and one user has a third of all events.
"""

import json
import random
from datetime import datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallyspan.sources.csv_snapshots import CSV_FIELDS
from tests.helpers import ago

CLIENTS = ["acme", "Acme", "a+b 100%", "_hidden", "zoë[1]", "007"]
ZONES = {
    "acme": "America/New_York",
    "Acme": "Pacific/Kiritimati",
    "a+b 100%": "+02:00",
    "_hidden": None,
    "zoë[1]": "Pacific/Pago_Pago",
    "idle": "Asia/Kathmandu",
}
ACCOUNTS = [None, 0, 1, 2, 3, 2**63 - 1]
USERS = [None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 2**63 - 1]
MODULES = [None, "", " ", "null", "a", "A", 'x,"y"', "Ｆ", "📊", "two\nlines"]
ACTIVITIES = [None, "", "open", "Open", "a\\b", "1", "é", " pad "]
AGES = [
    -2,
    0,
    1,
    2,
    3,
    4,
    7,
    8,
    14,
    15,
    29,
    30,
    31,
    45,
    61,
    90,
    91,
    120,
    180,
    365,
    366,
    367,
    400,
]
DELAYS = [timedelta(hours=hours) for hours in (1, 26.99, 27, 27.01, 35, 24 * 40)]
PROPS = [
    None,
    "",
    "[]",
    '{"device":"phone"}',
    '{ "device" : " phone\\"" }',
    '{"device":""}',
    '{"device":5}',
    '{"Device":"tablet"}',
    '{"inner":{"device":"kiosk"}}',
    '{"device":"phone"} trailing',
    '[{"device":"phone"}]',
    "{'device':'phone'}",
]
MALFORMED_LINES = [
    "",
    "  ",
    "42",
    "null",
    '"text"',
    "[1]",
    '{"user_id":',
    '{"a":1}{"a":2}',
    "<p>",
]

_TEXT = pa.string()
_ID = pa.int64()
_DAY = pa.date32()
_TIME = pa.timestamp("us")
SCHEMAS = {
    "usage_events": {
        "client": _TEXT,
        "event_date": _DAY,
        "account_id": _ID,
        "user_id": _ID,
        "module": _TEXT,
        "activity": _TEXT,
        "ts": _TIME,
        "props": _TEXT,
        "arrived_at": _TIME,
    },
    "minute_files": {"path": _TEXT, "arrived_at": _TIME, "content": _TEXT},
    "file_changes": {
        "change_id": _ID,
        "path": _TEXT,
        "changed_at": _TIME,
        "content": _TEXT,
    },
    "snapshot_lines": {"path": _TEXT, "line_no": _ID, "line": _TEXT},
    "tenants": {"client": _TEXT, "tz": _TEXT},
    "stat_requests": {
        "request_id": _ID,
        "client": _TEXT,
        "account_id": _ID,
        "as_of": _DAY,
        "days_back": pa.int32(),
    },
    "erasure_requests": {
        "request_id": _ID,
        "client": _TEXT,
        "user_id": _ID,
        "requested_at": _TIME,
    },
}


def write_edge_case_tables(folder, seed=1):
    """Write all input tables to `folder` and return its path."""
    rng = random.Random(seed)
    pick, files = rng.choice, _make_minute_files(rng)
    run_dates = [None, *map(ago, AGES)]
    lookback_days = [None, -1, 0, 1, 2, 30, 365, 2**31 - 1]
    tables = {
        "usage_events": _make_usage_events(rng),
        "minute_files": files,
        "file_changes": _make_file_changes(rng, [path for path, _, _ in files]),
        "snapshot_lines": _make_snapshot_lines(rng),
        "tenants": ZONES.items(),
        "stat_requests": [
            (
                n,
                pick(CLIENTS),
                pick([*ACCOUNTS, 99]),
                pick(run_dates),
                pick(lookback_days),
            )
            for n in range(300)
        ],
        "erasure_requests": [
            (n, pick(CLIENTS), pick([*USERS, 99]), _midnight_days_ago(0))
            for n in range(25)
        ],
    }
    return _write(folder, tables)


def write_empty_tables(folder):
    """Write all input tables to `folder` with no rows and return its path."""
    return _write(folder, dict.fromkeys(SCHEMAS, ()))


def _write(folder, tables):
    for name, records in tables.items():
        dicts = [dict(zip(SCHEMAS[name], record)) for record in records]
        table = pa.Table.from_pylist(dicts, pa.schema(SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _midnight_days_ago(age):
    return datetime.combine(ago(age), time())


def _make_timestamp(rng, age):
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    valid_ts = (
        _midnight_days_ago(age)
        + timedelta(minutes=30 * rng.choice([0, 1, 7, 8, 9, 11, 12, 13, 47]))
        + jitter
    )
    invalid_timestamps = [
        None,
        datetime(1969, 12, 31, 23, 45) + jitter,
        valid_ts + timedelta(days=365),
    ]
    return rng.choice(invalid_timestamps) if rng.random() < 0.05 else valid_ts


def _make_usage_events(rng):
    pick, events = rng.choice, []
    for _ in range(2500):
        age, is_hot_key = pick(AGES), rng.random() < 1 / 3
        client, account, user = (
            ("acme", 1, 1) if is_hot_key else map(pick, (CLIENTS, ACCOUNTS, USERS))
        )
        payload = (
            pick(MODULES),
            pick(ACTIVITIES),
            _make_timestamp(rng, age),
            pick(PROPS),
        )
        for _ in range(pick([1, 1, 1, 2, 3])):
            events.append(
                (
                    client,
                    ago(age),
                    account,
                    user,
                    *payload,
                    _midnight_days_ago(age) + pick(DELAYS),
                )
            )
    return events


def _make_document(rng, age):
    ts = _make_timestamp(rng, age)
    fields = {
        "account_id": rng.choice([*ACCOUNTS, "2", "007", -4, "-4", 1.0, 2**63, [1]]),
        "user_id": rng.choice([*USERS, "3", " 3", "anonymous", True, str(2**63)]),
        "module": rng.choice([*MODULES, 5, {"name": "a"}]),
        "activity": rng.choice([*ACTIVITIES, False]),
        "ts": ts and ts.isoformat() + rng.choice(["Z", "Z", "+05:30", "-0800", ""]),
        "Module": "other",
        "props": {"user_id": 77, "note": "}\n{"},
    }
    return dict(rng.sample(sorted(fields.items()), rng.choice([0, 4, 6, 7, 7, 7, 7])))


def _make_file_content(rng, age):
    documents = [_make_document(rng, age) for _ in range(rng.randint(0, 5))]
    lines = [
        json.dumps(document, ensure_ascii=rng.random() < 0.5) for document in documents
    ]
    layouts = [
        "\n".join(lines),
        "\r\n".join(lines * 2) + "\r\n",
        "\n".join(
            [*rng.sample(MALFORMED_LINES, 2), *lines, rng.choice(MALFORMED_LINES)]
        ),
        json.dumps(documents),
        json.dumps([*documents, None, 7, '{"user_id": 1}', [{}]], indent=1),
        json.dumps(documents)[:-3],
        "\n".join(json.dumps(document, indent=2) for document in documents),
        "\n\n".join(json.dumps(document, indent=2) for document in documents[:1]),
    ]
    return rng.choice(layouts)


def _make_minute_files(rng):
    pick, files = rng.choice, {}
    names = [
        "00-00.a",
        "00-00.b",
        "00-01.a",
        "11-59.a",
        "12-00",
        "23-59.a",
        "24-00.a",
        "x.json",
    ]
    for _ in range(400):
        age = pick(AGES)
        folder = pick(
            [*[ago(age)] * 12, "2024-02-30", "2024-10-7", "tmp", f"{ago(age)}/old", ""]
        )
        path = f"{pick([*CLIENTS, ''])}/{folder}/{pick([*names, '.00-02', '_SUCCESS', ''])}"
        files[path] = (
            path,
            _midnight_days_ago(age) + pick(DELAYS),
            _make_file_content(rng, age),
        )
    return [
        *files.values(),
        ("notes.txt", _midnight_days_ago(1), "{}"),
        (f"acme/{ago(5)}", _midnight_days_ago(1), "{}"),
    ]


def _make_file_changes(rng, paths):
    changed_paths = [
        *rng.sample(paths, 40),
        f"acme/{ago(200)}/new.json",
        f"newcomer/{ago(1)}/new.json",
    ]
    changes = [
        (
            n,
            rng.choice(changed_paths),
            _midnight_days_ago(rng.randint(0, 1)),
            rng.choice([None, _make_file_content(rng, 1)]),
        )
        for n in range(90)
    ]
    oldest_day_paths = [path for path in paths if f"/{ago(400)}/" in path]
    deletions = [
        (100 + n, path, _midnight_days_ago(-1), None)
        for n, path in enumerate(oldest_day_paths)
    ]
    return changes + changes[:10] + deletions


def _make_snapshot_line(rng):
    pick, age = rng.choice, rng.choice(AGES)
    ts = _make_timestamp(rng, age)
    fields = [
        pick([*ACCOUNTS, "-4", 2**63]),
        pick(ACTIVITIES),
        pick(MODULES[:-1]),
        ts and ts.isoformat() + pick(["Z", "+05:30", ""]),
        pick([*USERS, "anonymous", " 3"]),
        "ignored",
        pick([*CLIENTS, None]),
        pick([*[ago(age)] * 9, "2024-02-30"]),
        "surplus",
    ]
    values = [
        "" if field is None else str(field)
        for field in fields[: pick([0, 7, 9, *[8] * 20])]
    ]
    return ",".join(
        (
            '"' + value.replace('"', '\\"') + '"'
            if "," in value or rng.random() < 0.1
            else value
        )
        for value in values
    )


def _make_snapshot_lines(rng):
    completed_ranges = [(400, 30), (368, 3), (100, 3), (363, -2)]
    folders = [
        f"{ago(start)}-{ago(end)}" for start, end in [*completed_ranges, (366, 1)]
    ]
    lines = [
        (f"{folder}/_SUCCESS", 0, "")
        for folder in [*folders[:-1], "2023-02-30-2024-11-04"]
    ]
    lines += [
        (f"{folders[-1]}/old/_SUCCESS", 0, ""),
        (f"{folders[1]}/empty.csv", 0, ""),
    ]
    for folder in [*folders, "2023-02-30-2024-11-04"]:
        for name in ("a.csv", "b.csv", "notes.txt", "old/c.csv"):
            csv_lines = [
                ",".join(CSV_FIELDS),
                *(_make_snapshot_line(rng) for _ in range(120)),
            ]
            lines += [
                (f"{folder}/{name}", n, line) for n, line in enumerate(csv_lines, 1)
            ]
    return lines
