"""The tables maintained by the jobs, all stored under one root folder.

Tables that are updated per client and day are partitioned by date and client. Tables that add or
drop whole days are partitioned by date and sorted by client, which yields fewer, larger files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan import schemas
from tallyspan.spans import NAME_GLOB, Span
from tallyspan.storage.files import Folder
from tallyspan.storage.scratch import new_scratch_path
from tallyspan.storage.tables import KeyedTable, Table

_ACCOUNT_USER_KEY = ("client", "account_id", "user_id")
_CLIENT_DAY_KEY = ("event_date", "client")


class Warehouse:
    """The stores, snapshots, results and reports of a single deployment."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the session's scratch root."""
        return cls(spark, new_scratch_path(spark))

    def table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Table:
        """Return a handle to the table `name`, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by, sort_by)

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the report `name` with `df` and read it back."""
        report = self.table(f"reports/{name}", df.schema.toDDL())
        report.overwrite(df)
        return report.read()

    @property
    def export_root(self) -> str:
        """The default root path for CSV exports."""
        return f"{self.root}/exports"

    @property
    def packed_files(self) -> str:
        """The path of the plain Parquet table of packed minute files."""
        return f"{self.root}/minute_files.parquet"

    @property
    def deliveries(self) -> Table:
        """The typed event feed, stored as received."""
        return self.table(
            "deliveries", schemas.DELIVERY, ["event_date"], _ACCOUNT_USER_KEY
        )

    @property
    def compacted_events(self) -> Table:
        """Events from the minute files, with extra fields stored as a JSON object."""
        return self.table(
            "compacted_events", schemas.FULL_EVENT, _CLIENT_DAY_KEY, _ACCOUNT_USER_KEY
        )

    @property
    def quarantine(self) -> Table:
        """Corrupt documents, each with its source file and position in that file."""
        schema = "path STRING, client STRING, event_date DATE, position INT, document STRING, month DATE"
        return self.table("quarantine", schema, ["month"], ["path", "position"])

    @property
    def daily_usage(self) -> Table:
        """Usage keys per day, sufficient for any distinct count over any date range."""
        return self.table(
            "daily_usage", schemas.DAILY_USAGE, _CLIENT_DAY_KEY, _ACCOUNT_USER_KEY
        )

    @property
    def local_daily_usage(self) -> Table:
        """Daily usage in each client's local time zone."""
        schema = f"client STRING, local_date DATE, {schemas.USAGE_FIELDS}"
        return self.table(
            "local_daily_usage", schema, ["local_date", "client"], _ACCOUNT_USER_KEY
        )

    @property
    def counted_usage(self) -> KeyedTable:
        """Daily usage from the minute files, with an event count per row."""
        table = self.table(
            "counted_usage", schemas.COUNTED_USAGE, _CLIENT_DAY_KEY, _ACCOUNT_USER_KEY
        )
        return KeyedTable(table, {"n_events": F.sum})

    @property
    def last_seen(self) -> Table:
        """The last-seen state for each run date."""
        return self.table("last_seen", schemas.LAST_SEEN, ["as_of"], _ACCOUNT_USER_KEY)

    @property
    def run_state(self) -> Table:
        """The compacted usage history carried over between incremental runs."""
        return self.table(
            "run_state",
            f"{schemas.DAILY_USAGE}, as_of DATE",
            ["as_of"],
            _ACCOUNT_USER_KEY,
        )

    @property
    def results(self) -> Table:
        """The published measures for each run date; any Parquet reader can use `results/data`."""
        return self.table(
            "results", schemas.RESULT, ["as_of", "client"], ["measure", "days_back"]
        )

    @property
    def imported_snapshots(self) -> Table:
        """Rows imported from CSV snapshots."""
        schema = f"snapshot STRING, {schemas.EVENT}"
        return self.table(
            "imported_snapshots", schema, ["snapshot", "event_date"], _ACCOUNT_USER_KEY
        )

    def snapshot(self, span: Span) -> Table:
        """Return the raw event table for `span`. Snapshots share folders for overlapping dates."""
        root = f"{self.root}/snapshots/{span.name}"
        data_root = f"{self.root}/snapshots/data"
        return Table(
            self.spark,
            root,
            schemas.FULL_EVENT,
            ["event_date"],
            _ACCOUNT_USER_KEY,
            data_root=data_root,
        )

    def snapshot_state(self, span: Span) -> Table:
        """Return the last-seen state table for a snapshot's events."""
        return self.table(f"snapshots/{span.name}/last_seen", schemas.LAST_SEEN)

    def finished_snapshots(self) -> list[Span]:
        """List the spans of snapshots that have a committed manifest."""
        snapshots = Folder(self.spark, f"{self.root}/snapshots")
        names = {
            path.partition("/")[0]
            for path in snapshots.glob(f"{NAME_GLOB}/versions/*.json")
        }
        return [Span.from_name(name) for name in sorted(names)]
