"""Storage layout and atomic publishing for the five core tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import utc_date
from clickweave.marts import identity, schemas
from clickweave.storage.folders import Folder
from clickweave.storage.tables import PartitionedTable, Table, to_ddl

SESSION_DATE = "session_date"

# Partition column of each date-partitioned table.
_PARTITION_COLUMNS = {
    "sessions_grouped": SESSION_DATE,
    "fct_sessions": SESSION_DATE,
    "fct_channel_performance": "date",
}


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range, unbounded by default."""

    first: date = date.min
    last: date = date.max

    def holds(self, date_column: str) -> Column:
        """Return a predicate that checks whether ``date_column`` is within the range."""
        return (
            F.lit(True)
            if self == DateRange()
            else F.col(date_column).between(str(self.first), str(self.last))
        )


class DatePartitionedTable(PartitionedTable):
    """A table partitioned by UTC date."""

    def __init__(
        self,
        folder: Folder,
        columns: Mapping[str, str],
        partition_column: str = SESSION_DATE,
    ):
        super().__init__(
            folder, to_ddl({**columns, partition_column: "date"}), partition_column
        )

    def read_days(self, date_range: DateRange) -> DataFrame:
        """Read only the partitions within ``date_range``."""
        if date_range == DateRange():
            return self.read()
        return self.read_partitions(
            lambda day: str(date_range.first) <= day <= str(date_range.last)
        )


def with_session_date(sessions: DataFrame) -> DataFrame:
    """Add the partition column of session tables: the UTC date on which the session starts."""
    return sessions.withColumn(SESSION_DATE, utc_date("session_start_at"))


@dataclass(frozen=True)
class Warehouse:
    """The core tables under one root. Each has two folders, ``<name>/a`` and ``<name>/b``, of which one is published.

    A table is rebuilt in its inactive folder. A numbered manifest in ``_attempts`` then publishes any number of
    tables atomically, so readers see either all old versions or all new ones. A ``snapshot`` is pinned to the latest
    manifest at the time it is taken; otherwise every call rereads the latest manifest.
    """

    root: Folder
    _pinned: Mapping | None = None

    sessions_grouped = property(lambda self: self.table("sessions_grouped"))
    fct_sessions = property(lambda self: self.table("fct_sessions"))
    dim_customer_identity = property(lambda self: self.table("dim_customer_identity"))
    dim_customer = property(lambda self: self.table("dim_customer"))
    fct_channel_performance = property(
        lambda self: self.table("fct_channel_performance")
    )

    def table(self, name: str) -> Table:
        """The published copy of a table. One that was never published does not exist, and reads as empty."""
        if name not in schemas.TABLES:
            raise ValueError(
                f"unknown table '{name}': choose from {', '.join(schemas.TABLES)}"
            )
        folder = self.root / name / self._copy(name)["folder"]
        columns = schemas.TABLES[name]
        return (
            DatePartitionedTable(folder, columns, _PARTITION_COLUMNS[name])
            if name in _PARTITION_COLUMNS
            else Table(folder, to_ddl(columns))
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, selecting its declared columns in schema order."""
        return self.table(name).read().selectExpr(*schemas.TABLES[name])

    def snapshot(self) -> "Warehouse":
        return Warehouse(self.root, self._latest())

    def draft(self, table_names: Collection[str]) -> "Warehouse":
        """Return a snapshot that points the given tables at their inactive folders for rewriting."""
        snapshot = self.snapshot()
        manifest = snapshot._latest()
        inactive_folders = {
            name: "b" if snapshot._copy(name)["folder"] == "a" else "a"
            for name in table_names
        }
        draft_tables = {
            name: {"folder": folder, "attempt": manifest["attempt"] + 1}
            for name, folder in inactive_folders.items()
        }
        return Warehouse(
            self.root, {**manifest, "tables": manifest["tables"] | draft_tables}
        )

    def record(self, outcome: str, **details) -> None:
        """Record an attempt, publishing this snapshot's tables. Fails if another was recorded since the snapshot."""
        previous = self._latest()
        manifest = {
            "attempt": previous["attempt"] + 1,
            "outcome": outcome,
            **details,
            "tables": previous["tables"],
        }
        (self.root / "_attempts").record(str(manifest["attempt"]), manifest)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Rewrite one table in its inactive folder, then publish it."""
        draft = self.draft([name])
        draft.table(name).rewrite(rows)
        draft.record("published")

    def attempts(self) -> list[dict]:
        """Return every recorded publish attempt, oldest first, with its ``outcome`` and any ``reason``."""
        log = self.root / "_attempts"
        return [log.note(str(index + 1)) for index in range(log.last_number())]

    def built_by(self, name: str) -> int | None:
        """Return the attempt number of a published table's last full rebuild."""
        return self._copy(name)["attempt"]

    def device_owners(self) -> DataFrame:
        """Return the device-to-customer mapping derived from the stored identities."""
        return identity.device_owners(
            identity.links_from_identities(self.dim_customer_identity.read())
        )

    def attributed_sessions(
        self, date_range: DateRange = DateRange(), *, keep_unowned: bool = False
    ) -> DataFrame:
        """Return the stored sessions attributed to customers, the input to customer reports and models."""
        snapshot = self.snapshot()
        sessions = snapshot.fct_sessions.read_days(date_range)
        return identity.attribute_sessions(
            sessions, snapshot.device_owners(), keep_unowned=keep_unowned
        )

    def create_views(self) -> None:
        """Register temporary views for all tables (with partition columns), device owners and attributed sessions."""
        snapshot = self.snapshot()
        for name in schemas.TABLES:
            snapshot.table(name).read().createOrReplaceTempView(name)
        snapshot.device_owners().createOrReplaceTempView("device_customer_mapping")
        snapshot.attributed_sessions().createOrReplaceTempView("sessions_with_customer")

    def _latest(self) -> Mapping:
        log = self.root / "_attempts"
        return (
            self._pinned
            or log.note(str(log.last_number()))
            or {"attempt": 0, "tables": {}}
        )

    def _copy(self, name: str) -> Mapping:
        return self._latest()["tables"].get(
            name, {"folder": "unpublished", "attempt": None}
        )
