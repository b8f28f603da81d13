"""The rolling-year snapshot: built once from raw files, then updated incrementally each day."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tallyspan.functions.lookback import in_date_range
from tallyspan.operators.last_seen import build_state, merge_state
from tallyspan.operators.snapshots import reconcile
from tallyspan.plans.ingest import quarantine
from tallyspan.sources import csv_snapshots
from tallyspan.sources.minute_files import (
    read_files_in_range,
    parse_documents,
    parse_events,
)
from tallyspan.spans import Span, find_base_snapshot
from tallyspan.storage.tables import Metadata, Partitions
from tallyspan.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class YearSnapshot:
    """A saved rolling-year snapshot, its base snapshot (`source`), and rejected record counts.

    Events from minute files include `further_fields`; events from CSV snapshots do not.
    """

    span: Span
    events: DataFrame
    source: Span | None = None
    n_corrupt: int = 0
    n_malformed: int = 0

    def with_origin(self) -> DataFrame:
        """Return the events with an `origin` column: `snapshot` (the base snapshot) or `file`."""
        boundary = self.source.end if self.source else self.span.first
        origin = when(col("event_date") < boundary, "snapshot").otherwise("file")
        return self.events.withColumn("origin", origin)


def rebuild_year(warehouse: Warehouse, input_root: str, as_of: date) -> YearSnapshot:
    """Build the snapshot for `as_of` from raw files only. An empty year creates no snapshot."""
    span = Span.year_before(as_of)
    files = read_files_in_range(warehouse.spark, input_root, span.first, span.last)
    if not warehouse.snapshot(span).partitions() and files.isEmpty():
        return YearSnapshot(span, warehouse.snapshot(span).read())
    return _write_snapshot(warehouse, span, parse_documents(files))


def roll_forward(
    warehouse: Warehouse, input_root: str, as_of: date, csv_root: str | None = None
) -> YearSnapshot:
    """Build the snapshot for `as_of` from a base snapshot and the raw files for the missing days.

    The base is a warehouse snapshot or, if more recent, a completed CSV snapshot under `csv_root`;
    it is never modified. Falls back to a full rebuild if there is no base snapshot.
    """
    warehouse_spans = warehouse.finished_snapshots()
    csv_spans = (
        csv_snapshots.list_completed_spans(warehouse.spark, csv_root)
        if csv_root
        else []
    )
    base_span = find_base_snapshot(warehouse_spans + csv_spans, as_of)
    if base_span is None:
        return rebuild_year(warehouse, input_root, as_of)

    span = Span.year_before(as_of)
    if base_span.end == as_of:
        log.warning(
            "%s is up to date, so no file is read; `rebuild` reads them anew",
            base_span.name,
        )
    files = read_files_in_range(
        warehouse.spark, input_root, max(base_span.end, span.first), span.last
    )
    if base_span in warehouse_spans:
        reused_partitions = [
            day
            for day in warehouse.snapshot(base_span).partitions()
            if day >= str(span.first)
        ]
        return _write_snapshot(
            warehouse, span, parse_documents(files), base_span, reused_partitions
        )
    csv_records = (
        csv_snapshots.parse_lines(
            csv_snapshots.read_lines(warehouse.spark, csv_root, [base_span])
        )
        .filter(col("is_malformed") | in_date_range(span.first, base_span.end))
        .withColumnRenamed("is_malformed", "is_corrupt")
    )
    records = parse_documents(files).unionByName(csv_records, allowMissingColumns=True)
    return _write_snapshot(warehouse, span, records, base_span)


def build_year_last_seen(warehouse: Warehouse, snapshot: YearSnapshot) -> DataFrame:
    """Return the last-seen state stored alongside `snapshot`, building it if missing or stale.

    If the base snapshot has an up-to-date state, only the new days are read.
    """
    state_table = warehouse.snapshot_state(snapshot.span)
    as_of = snapshot.span.end
    if not _has_current_state(warehouse, snapshot.span):
        if snapshot.source and _has_current_state(warehouse, snapshot.source):
            new_events = snapshot.events.filter(
                in_date_range(snapshot.source.end, as_of)
            )
            state = merge_state(
                warehouse.snapshot_state(snapshot.source).read(), new_events, as_of
            )
        else:
            state = build_state(snapshot.events, as_of)
        state_table.overwrite(state, _get_snapshot_metadata(warehouse, snapshot.span))
    return state_table.read()


def reconcile_csv_snapshot(
    spark: SparkSession, csv_root: str, input_root: str, as_of: date
) -> DataFrame:
    """Return the client-days where the base CSV snapshot for `as_of` differs from the raw files."""
    span = find_base_snapshot(
        csv_snapshots.list_completed_spans(spark, csv_root), as_of
    ) or Span(as_of, as_of)
    lines = csv_snapshots.read_lines(spark, csv_root, [span])
    snapshot_rows = csv_snapshots.filter_valid_rows(csv_snapshots.parse_lines(lines))
    files = read_files_in_range(spark, input_root, span.first, span.last)
    return reconcile(
        snapshot_rows.filter(in_date_range(span.first, span.end)), parse_events(files)
    )


def _write_snapshot(
    warehouse: Warehouse,
    span: Span,
    records: DataFrame,
    base_span: Span | None = None,
    reused_partitions: Partitions = (),
) -> YearSnapshot:
    """Parse and write `records` in one pass, routing corrupt records to a separate partition."""
    is_corrupt = col("is_corrupt")
    snapshot = warehouse.snapshot(span)
    counts = {}
    reject = struct("path", "client", "event_date", "position", "document")
    rows = records.withColumn("reject", when(is_corrupt, reject)).withColumn(
        "event_date", when(~is_corrupt, col("event_date"))
    )

    def handle_rejects(rejects: DataFrame) -> None:
        counts["n_corrupt"] = quarantine(warehouse, rejects.dropna(subset="document"))
        if base_span and (n_malformed := rejects.count() - counts["n_corrupt"]):
            log.warning("dropped %d malformed snapshot lines", n_malformed)
            counts["n_malformed"] = n_malformed

    snapshot.derive(
        warehouse.snapshot(base_span or span), reused_partitions, rows, handle_rejects
    )
    return YearSnapshot(span, snapshot.read(), base_span, **counts)


def _get_snapshot_metadata(warehouse: Warehouse, span: Span) -> Metadata:
    return {"snapshot_version": warehouse.snapshot(span).manifest().version}


def _has_current_state(warehouse: Warehouse, span: Span) -> bool:
    """Return whether the saved state matches the snapshot version; a rebuild invalidates it."""
    state_metadata = warehouse.snapshot_state(span).manifest().notes
    return (
        span in warehouse.finished_snapshots()
        and state_metadata == _get_snapshot_metadata(warehouse, span)
    )
