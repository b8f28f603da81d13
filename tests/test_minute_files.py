"""Tests for reading minute files. All file contents, including corrupt ones, are synthetic."""

import json
import random
from collections import Counter
from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import array_join, col

from tallyspan import schemas
from tallyspan.functions.times import parse_instant
from tallyspan.operators.breakdowns import count_users_by_property
from tallyspan.operators.fields import compute_field_breakdown
from tallyspan.operators.quality import detect_schema_drift
from tallyspan.plans import ingest
from tallyspan.sources import minute_files
from tallyspan.sources.file_tree import FileTree
from tests.helpers import (
    AS_OF,
    multiset,
    make_event,
    make_df,
    json_lines,
    rows,
    write_tree,
)

DAY = date(2024, 1, 2)


def create_minute_files_df(spark, contents, folder=f"acme/{DAY}"):
    records = [
        (f"{folder}/{name}", None, content) for name, content in contents.items()
    ]
    return make_df(spark, records, schemas.MINUTE_FILE)


def try_parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def expected_documents(content):
    """Yield (is_corrupt, user_id, module) for each document, using Python's JSON parser."""
    parsed = try_parse_json(content)
    if not isinstance(parsed, dict | list):
        parsed = [try_parse_json(line) for line in content.split("\n") if line.strip()]
    for document in [parsed] if isinstance(parsed, dict) else parsed:
        fields = document if isinstance(document, dict) else {}
        user_id = fields.get("user_id")
        module = fields.get("module")
        user_id = (
            int(user_id) if isinstance(user_id, str) and user_id.isdigit() else user_id
        )
        yield (
            not isinstance(document, dict),
            user_id if type(user_id) is int and -(2**63) <= user_id < 2**63 else None,
            module if isinstance(module, str) else None,
        )


def test_parsing_fuzzed_files_matches_strict_json_parser(spark):
    rng = random.Random(7)
    nested_doc = (
        r'{"user_id":12,"module":"a\\\"b: ","x":{"k":1,"k":[2.5,null]},"user_id":"34"}'
    )
    flat_doc = '{"module":"m","user_id":5}'
    seed_texts = [
        nested_doc,
        f"{nested_doc}\n{flat_doc}",
        f'[{flat_doc},"{{}}",\n{nested_doc}]',
        flat_doc.replace(",", ",\n"),
    ]
    fragments = [*"\"\\{}[],:\n\t -.e1'", "", "", "NaN", "null", '\\"', flat_doc]
    fragments += [
        '],"x":[',
        '],"values":[',
        "]}",
        ',{"account_id":"end"}]}',
        ',["end"]]}',
    ]
    contents = {}
    for file_index in range(6000):
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(0, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.choice([0, 0, 1, 4]) :]
            )
        contents[str(file_index)] = text

    documents = minute_files.parse_documents(create_minute_files_df(spark, contents))
    file_name_col = minute_files.path_segment(3)
    assert rows(documents, file_name_col, "is_corrupt", "user_id", "module") == Counter(
        (name, *document)
        for name, text in contents.items()
        for document in expected_documents(text)
    )


def test_json_injection_cannot_escape_parser_wrapper(spark):
    payloads = [
        '{"device":"web"}],"tags":[1',
        '{"device":"web"}],"more":[{"user_id":3}',
        '1],"values":[{"device":"web"}',
        '[{"device":"web"}]],"x":[',
    ]
    documents = minute_files.parse_documents(
        create_minute_files_df(spark, dict(enumerate(payloads)))
    )
    assert rows(documents, "document", "is_corrupt") == multiset(
        *((text, True) for text in payloads)
    )
    events = make_df(spark, [make_event(props=text) for text in payloads])
    assert set(rows(count_users_by_property(events, "device", AS_OF), "device")) == {
        (None,)
    }


def test_logs_corrupt_document_count(spark, caplog):
    result = ingest.read_events(
        create_minute_files_df(spark, {"a": json_lines(1) + "junk\n[\n"})
    )
    assert (result.rows.count(), result.n_rejected, caplog.messages) == (
        1,
        2,
        ["2 corrupt documents"],
    )


@pytest.mark.parametrize("folders_per_group", [2, 64])
def test_file_tree_matches_packed_table(
    spark, tmp_path, monkeypatch, folders_per_group
):
    monkeypatch.setattr(
        "tallyspan.sources.file_tree.FOLDERS_PER_GROUP", folders_per_group
    )
    contents = {f"acme/2024-01-0{n}/00-00": json_lines(n) for n in range(1, 5)}
    contents |= {
        f"acme/{DAY}/{name}": "{}" for name in (".hidden", "_tmp/a", "old/.a", "old/b")
    }
    contents |= {
        "acme/2024-02-01/00-00": "",
        "_odd/2024-02-01/a": "{}",
        "b/.c": "",
        "d.txt": "e",
    }
    tree_root = write_tree(tmp_path / "tree", contents)
    packed_path = str(tmp_path / "files.parquet")
    records = [(path, None, content) for path, content in contents.items()]
    make_df(spark, records, schemas.MINUTE_FILE).write.parquet(packed_path)

    def collect_listings_and_contents(root):
        event_files = minute_files.event_files(
            minute_files.read_files_in_range(spark, root)
        )
        return (
            rows(minute_files.list_files(spark, root), "path", "n_bytes"),
            rows(event_files, "path", "content"),
            set(rows(minute_files.list_folders(spark, root))),
        )

    with mock.patch.object(
        FileTree, "read_group", autospec=True, side_effect=FileTree.read_group
    ) as read_group:
        assert collect_listings_and_contents(
            tree_root
        ) == collect_listings_and_contents(packed_path)
    assert (
        max(len(call.args[1]) for call in read_group.call_args_list)
        <= folders_per_group
    )


def test_field_breakdown_flattens_nested_extra_fields(spark):
    nested_doc = '{"user_id":1,"a":{"b":[1,[2.5],{"c":"x"},"1","1",null]},"d":0,"d":{"e":0,"e":true}}'
    documents = minute_files.parse_documents(
        create_minute_files_df(spark, {"1": nested_doc, "2": '{"a":{"b":-3}}'})
    )
    breakdown = compute_field_breakdown(documents).withColumn(
        "field", array_join("field", ".")
    )
    assert rows(breakdown.drop("client")) == multiset(
        ("a.b", "number", None, 2, 1, -3.0, 2.5),
        ("a.b", "string", "1", 1, 1, None, None),
        ("a.b.c", "string", "x", 1, 1, None, None),
        ("d.e", "boolean", "true", 1, 1, None, None),
    )


def test_large_documents_are_not_truncated(spark):
    module = 'a"b\\' * 200_000
    files = create_minute_files_df(
        spark, {"big": json.dumps([{"module": module, "user_id": 1}], indent=1)}
    )
    assert rows(minute_files.parse_events(files), "module", "user_id") == multiset(
        (module, 1)
    )


def test_parse_instant_requires_timezone_and_converts_to_utc(spark):
    expected = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T00:00:00.123456+05:30": datetime(2023, 12, 31, 18, 30, 0, 123456),
        "2024-01-01T10:00Z": datetime(2024, 1, 1, 10),
        "20240101T100001,5-0100": datetime(2024, 1, 1, 11, 0, 1, 500000),
        "2024-01-01T10:00:00+02": datetime(2024, 1, 1, 8),
        "2024-01-01T10:00:00": None,
        "2024-02-30T10:00:00Z": None,
        "2024-01-01T10:00:00Z\n": None,
        "2024-01-01": None,
        "": None,
    }
    input_df = make_df(spark, [(text,) for text in expected], "text STRING")
    assert (
        dict(input_df.select("text", parse_instant(col("text"))).collect()) == expected
    )


def test_corrupt_documents_are_counted_during_parsing(spark):
    observation = Observation()
    events = minute_files.parse_events(
        create_minute_files_df(spark, {"a": json_lines(1, 2) + "junk"}), observation
    )
    assert len(events.collect()) == 2
    assert observation.get == {"n_documents": 3, "n_corrupt": 1}


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    files = create_minute_files_df(
        spark, {"a": '{"id":1,"x":{"k":1,"k":2},"id":"1"," id":null}'}
    )
    drift = detect_schema_drift(minute_files.parse_documents(files))
    assert rows(drift, "field", "json_type", "n_events") == multiset(
        ("id", "string", 1), ("x", "object", 1), (" id", "null", 1)
    )


def test_file_tree_paths_are_relative_to_root(spark, tmp_path):
    folders = [
        "2024-01-02",
        "2024-01-03",
        "2024-01-02/old",
        "2024-01-00",
        "results",
        "2031-01-02",
    ]
    files = {
        f"a b%20[1]/{folder}/00-00.json": json_lines(n)
        for n, folder in enumerate(folders)
    }
    root = write_tree(tmp_path / "2020-01-01" / "in {put}", files)

    day_files = minute_files.read_files_in_range(spark, root, first=DAY, last=DAY)
    assert rows(
        minute_files.parse_events(day_files), "path", "client", "event_date"
    ) == multiset(("a b%20[1]/2024-01-02/00-00.json", "a b%20[1]", DAY))
    assert not any("2024-01-03" in path for path in day_files.inputFiles())
    all_events = minute_files.parse_events(
        minute_files.read_files_in_range(spark, root)
    )
    assert rows(all_events, "user_id") == multiset((0,), (1,), (5,))
    assert rows(minute_files.list_files(spark, root), "path") == multiset(*zip(files))


def test_packed_table_read_pushes_down_arrival_filter(spark, tmp_path, capsys):
    arrivals = {
        "2024-01-01/a": 1,
        "2024-01-02/a": 2,
        "2024-01-02/late": 9,
        "9999-12-31/a": 3,
    }
    records = [
        (f"acme/{name}", datetime(2024, 1, day), "{}") for name, day in arrivals.items()
    ]
    root = str(tmp_path / "files.parquet")
    make_df(spark, records, schemas.MINUTE_FILE).write.parquet(root)

    day_files = minute_files.read_files_in_range(spark, root, DAY, DAY)
    assert rows(day_files, "path") == multiset(
        ("acme/2024-01-02/a",), ("acme/2024-01-02/late",)
    )
    day_files.explain("formatted")
    assert "GreaterThanOrEqual(arrived_at,2024-01-02" in capsys.readouterr().out
    assert minute_files.read_files_in_range(spark, root, DAY).count() == 3


def test_missing_input_root_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        minute_files.read_files_in_range(spark, str(tmp_path / "misspelt"))


def test_compaction_preserves_extra_fields_and_quarantines_idempotently(
    spark, warehouse
):
    files = create_minute_files_df(
        spark, {"a": json_lines(1, tags=["web"]) + "junk\njunk\n"}
    )
    for _ in range(2):
        corrupt_files = ingest.compact_files(warehouse, files)
    assert rows(corrupt_files, "n_events", "n_corrupt", "status") == multiset(
        (1, 2, "damaged")
    )
    compacted_events = warehouse.compacted_events.read()
    assert rows(compacted_events, "user_id", "further_fields") == multiset(
        (1, '{"tags":["web"]}')
    )
    assert rows(
        warehouse.quarantine.read(), "path", "position", "document"
    ) == multiset((f"acme/{DAY}/a", 1, "junk"), (f"acme/{DAY}/a", 2, "junk"))


def test_compacting_client_day_preserves_other_partitions(spark, warehouse):
    initial_contents = {f"{DAY}/a": json_lines(1), "2024-01-03/a": json_lines(2)}
    other_client_files = create_minute_files_df(
        spark, {"a": json_lines(3)}, f"other/{DAY}"
    )
    ingest.compact_files(
        warehouse,
        create_minute_files_df(spark, initial_contents, "acme").union(
            other_client_files
        ),
    )
    next_day_folders = warehouse.compacted_events.folders(["2024-01-03"])

    ingest.compact_files(
        warehouse, create_minute_files_df(spark, {"a": json_lines(4, 4)})
    )
    assert rows(warehouse.compacted_events.read(), "user_id") == multiset(
        (2,), (3,), (4,), (4,)
    )
    assert warehouse.compacted_events.folders(["2024-01-03"]) == next_day_folders
