"""Tests for deduplicating redelivered events: duplicate detection and shuffle counts."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyspan import schemas
from tallyspan.streaming import redeliveries
from tallyspan.streaming.replay import replay
from tests.helpers import make_event, make_df, rows

LATE_ARRIVAL_FIELDS = {"arrived_at": make_event(-30)["ts"]}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that replays events in two arrival periods and reads the deduplicated output."""

    def deliver_events(*events):
        path = str(tmp_path / "deliveries.parquet")
        pq.write_table(make_df(spark, events).toArrow(), path)
        replay(
            spark,
            path,
            schemas.DELIVERY,
            lambda stream: redeliveries.drop_redelivered(warehouse, stream),
            landing=str(tmp_path / "landing"),
            n_periods=2,
        )
        return redeliveries.unique_events(warehouse).read()

    return deliver_events


@pytest.fixture
def shuffles(monkeypatch):
    """Record the number of full-event shuffles per Parquet write, excluding key-only shuffles."""
    shuffle_counts = []
    original_parquet = DataFrameWriter.parquet

    def count_shuffles_and_write(writer, *args):
        with redirect_stdout(StringIO()) as plan:
            writer._df.explain("formatted")
        shuffle_counts.append(
            len(re.findall(r"\) Exchange\nInput .*props", plan.getvalue()))
        )
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    return shuffle_counts


def test_landing_avoids_shuffle_and_deduplication_shuffles_once(deliver, shuffles):
    assert (
        deliver(
            make_event(),
            make_event(),
            make_event(**LATE_ARRIVAL_FIELDS),
            make_event(user_id=2, **LATE_ARRIVAL_FIELDS),
        ).count()
        == 2
    )
    assert shuffles == [0, 1, 0, 1]


def test_heavily_duplicated_events_are_preaggregated_to_avoid_skew(
    spark, deliver, shuffles, monkeypatch
):
    monkeypatch.setattr(redeliveries, "BYTES_PER_TASK", 10_000)
    new_event = make_event(user_id=2, **LATE_ARRIVAL_FIELDS)
    output = deliver(
        make_event(), *[make_event(**LATE_ARRIVAL_FIELDS), new_event] * 200
    )
    assert rows(output) == rows(make_df(spark, [make_event(), new_event]))
    assert shuffles == [0, 1, 0, 2]


def test_skewed_user_day_is_split_by_size(deliver, warehouse, monkeypatch):
    monkeypatch.setattr(redeliveries, "BYTES_PER_TASK", 20_000)
    assert (
        deliver(*(make_event(props=f'{{"ms": {n:1000}}}') for n in range(600))).count()
        == 600
    )
    files = Path(warehouse.root).glob("unique_events/data/**/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 40


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_late_deliveries_are_deduplicated_by_exact_match(
    spark, deliver, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("tallyspan.joins.MAX_BROADCAST_ROWS", max_broadcast_rows)
    originals = [
        make_event(),
        make_event(user_id=None, ts=None),
        make_event(account_id=None),
        make_event(props="{}"),
    ]
    near_duplicates = [
        make_event(user_id=None),
        make_event(module="M"),
        make_event(client="acme "),
        make_event(props=""),
    ]
    near_duplicates += [
        make_event(props="null"),
        make_event(props="{ }"),
        make_event(2, ts=make_event()["ts"]),
    ]
    duplicates, new_events = (
        [delivery | LATE_ARRIVAL_FIELDS for delivery in group]
        for group in (originals, near_duplicates)
    )
    assert rows(deliver(*originals, *duplicates, *new_events, *new_events)) == rows(
        make_df(spark, originals + new_events)
    )
