"""Daily load from event shards to the five warehouse tables: full refresh, incremental load or one-day backfill.

Each table is built from its persisted upstream table, and every step is idempotent. A full table rebuild is staged
and published once complete; a full refresh publishes all its tables atomically. Individual date partitions are
overwritten in place. The starting watermark of such a write must survive a crash, since a partially written
table may already contain a later date. Each run therefore records its watermark before writing anything.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, time
from enum import StrEnum
from functools import cached_property
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickweave.defaults import START_DATE
from clickweave.functions.registry import register_functions
from clickweave.functions.times import ONE_DAY
from clickweave.marts import channels, customers, identity, schemas, sessions
from clickweave.marts.staging import stage_events
from clickweave.marts.warehouse import (
    SESSION_DATE,
    DatePartitionedTable,
    DateRange,
    Warehouse,
    with_session_date,
)
from clickweave.quality import assertions
from clickweave.quality.freshness import ERROR_AFTER_HOURS, WARN_AFTER_HOURS, freshness
from clickweave.sources.schemas import SESSION_EVENT
from clickweave.sources.shards import Shards
from clickweave.spark import with_small_tasks
from clickweave.storage.folders import Folder, materialize, scratch_scope

log = logging.getLogger(__name__)

TABLE_SELECTIONS = {
    "all": tuple(schemas.TABLES),
    "core": (
        "sessions_grouped",
        "fct_sessions",
        "dim_customer_identity",
        "dim_customer",
    ),
    "marketing": ("fct_channel_performance",),
    **{table: (table,) for table in schemas.TABLES},
}

# The upstream tables that each downstream table reads.
TABLE_DEPENDENCIES = {
    "fct_sessions": ("sessions_grouped",),
    "dim_customer_identity": ("fct_sessions",),
    "dim_customer": ("fct_sessions", "dim_customer_identity"),
    "fct_channel_performance": ("fct_sessions",),
}

# Session facts are a row-wise transformation of a table with the same layout, so they need no shuffle.
_WRITE_OPTIONS = {"fct_sessions": {"clustered": True}}

# Journal directories where scheduled runs and backfills record the tables they have started and completed.
_JOURNALS = _RUNS, _BACKFILLS = "_runs", "_backfills"

_MAX_REASON_LENGTH = 1000


class RefreshRejectedError(ValueError):
    """A full refresh was not published, because it would have emptied a table."""


class LoadMode(StrEnum):
    FULL = "full"
    INCREMENTAL = "incremental"
    BACKFILL = "backfill"


@dataclass(frozen=True)
class RunConfig:
    """Configuration for one run of the load.

    mode: ``FULL`` rebuilds everything. ``INCREMENTAL`` overwrites each table's partitions from its latest stored
        date onward, or builds the whole table if it is empty. ``BACKFILL`` overwrites ``execution_date``.
        The two customer tables are always rebuilt in full.
    select: a key of ``TABLE_SELECTIONS``.
    look_back: also read the adjacent shards, and keep only sessions that start on the dates being overwritten.
        Without it, a session that crosses midnight is split in two, and a few late-arriving events overwrite
        the entire earlier partition they belong to. Disable it only to reproduce tables built that way.
    days_per_commit: write a long catch-up in batches of this many days, oldest first.
    ignore_future_days: start from the latest stored date up to ``today``. Otherwise one device with a fast clock
        makes incremental runs start in the future and write nothing; the run report shows when this happens.
    allow_emptying: publish a full refresh even if it empties a non-empty table.
    checked_at: the time of the freshness check; defaults to 00:00 UTC on ``today``.
    name: rerunning with the same name resumes the run and skips completed tables. A full refresh restarts
        instead, since the output of an unpublished attempt is never reused.
    """

    today: date
    mode: LoadMode = LoadMode.INCREMENTAL
    start_date: date = START_DATE
    execution_date: date | None = None
    select: str = "all"
    look_back: bool = True
    days_per_commit: int | None = None
    ignore_future_days: bool = False
    allow_emptying: bool = False
    checked_at: datetime | None = None
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self) -> None:
        if (LoadMode(self.mode) == LoadMode.BACKFILL) != (
            self.execution_date is not None
        ):
            raise ValueError(
                "a backfill needs an execution date, and no other mode takes one"
            )
        if self.select not in TABLE_SELECTIONS:
            raise ValueError(
                f"unknown selection '{self.select}': choose from {', '.join(TABLE_SELECTIONS)}"
            )


class Commit(NamedTuple):
    """A durable write: either one batch of a table's partitions, or the completion of that table's load."""

    table: str
    finished: bool


class RunReport(NamedTuple):
    """Data quality results for a run. A stale source, failed tests and future dates do not fail the run."""

    freshness: Row | None
    tests: list[Row]
    future_days: dict[str, str]


def run_daily(shards: Shards | None, warehouse: Warehouse, run: RunConfig) -> RunReport:
    """Register the SQL functions, check source freshness, load the selected tables and run their data tests.

    Only ``sessions_grouped`` needs ``shards``.
    """
    register_functions(warehouse.root.spark)
    source_freshness = (
        check_source_freshness(
            shards, run.checked_at or datetime.combine(run.today, time.min, UTC)
        )
        if shards
        else None
    )
    for commit in DailyLoad(shards, warehouse, run).commits():
        log.info(
            "run %s stored %s %s",
            run.name,
            "table" if commit.finished else "some days of",
            commit.table,
        )
    return RunReport(
        source_freshness,
        run_data_tests(warehouse, run.select),
        check_future_dates(warehouse, run),
    )


def check_future_dates(warehouse: Warehouse, run: RunConfig) -> dict[str, str]:
    """Return the latest partition date of each selected table that has rows dated after ``run.today``."""
    snapshot, future_dates = warehouse.snapshot(), {}
    for name in TABLE_SELECTIONS[run.select]:
        table = snapshot.table(name)
        if isinstance(table, DatePartitionedTable) and (
            latest_date := table.newest(lambda day: day > str(run.today))
        ):
            log.warning(
                "%s has rows dated %s: incremental runs start there unless told to ignore it",
                name,
                latest_date,
            )
            future_dates[name] = latest_date
    return future_dates


def run_data_tests(warehouse: Warehouse, select: str = "all") -> list[Row]:
    """Run the declared data tests on the selected tables and return the results."""
    snapshot = warehouse.snapshot()
    return assertions.run_tests(
        {name: snapshot.read(name) for name in TABLE_SELECTIONS[select]}
    )


def check_source_freshness(
    shards: Shards,
    checked_at: datetime,
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> Row:
    """Return the freshness of the latest non-empty shard that has a date suffix."""
    suffix = F.lit(shards.newest_day()).cast("string")
    latest_shard = shards.folder.spark.range(1, numPartitions=1).select(
        suffix.alias("table_suffix")
    )
    result = freshness(
        latest_shard, [checked_at], warn_after_hours, error_after_hours
    ).first()
    if result.status != "pass":
        log.warning(
            "source freshness is '%s': the newest shard is %s hours old",
            result.status,
            result.age_hours,
        )
    return result


class DailyLoad:
    """One run of the load, as a sequence of commits. It can be stopped safely after any commit."""

    def __init__(self, shards: Shards | None, warehouse: Warehouse, run: RunConfig):
        self.shards = shards
        self.warehouse = warehouse
        self.run = run
        self.journal = warehouse.root / (
            _BACKFILLS if run.mode == LoadMode.BACKFILL else _RUNS
        )
        self._require_inputs()

    def commits(self) -> Iterator[Commit]:
        """Load the selected tables in order, yielding a ``Commit`` after each write."""
        selected_tables = TABLE_SELECTIONS[self.run.select]
        if self.run.mode == LoadMode.FULL:
            self._refresh(selected_tables)
            self._close_stopped_runs(selected_tables)
            yield from (Commit(name, finished=True) for name in selected_tables)
            return
        watermarks = {name: self._begin(name) for name in selected_tables}
        for name, watermark in watermarks.items():
            if not (self.journal / name).note(f"{self.run.name}.stored"):
                yield from self._store(name, self._days_to_replace(name, watermark))
                self._finish(name)
                yield Commit(name, finished=True)

    def build(self, name: str, days: DateRange, upstream: Warehouse) -> DataFrame:
        """Build a table's rows for a date range, or in full, from the shards or the ``upstream`` tables."""
        upstream = replace(upstream, root=Folder(self._reader, upstream.root.path))
        match name:
            case "sessions_grouped":
                return self._group_sessions(days)
            case "fct_sessions":
                return with_session_date(
                    sessions.session_facts(upstream.sessions_grouped.read_days(days))
                )
            case "fct_channel_performance":
                return channels.channel_performance(
                    upstream.fct_sessions.read_days(days)
                )
            case "dim_customer_identity":
                return identity.customer_identities(upstream.fct_sessions.read())
            case "dim_customer":
                return customers.customer_profiles(
                    upstream.attributed_sessions(), self.run.today
                )

    def read_events(self, first: date, last: date) -> DataFrame:
        """Read session events from the shards dated ``first`` through ``last``, in tasks of bounded size."""
        return Shards(
            Folder(self._reader, self.shards.folder.path), SESSION_EVENT
        ).read_days(first, last)

    @cached_property
    def _reader(self) -> SparkSession:
        """The Spark session for all inputs. Tasks are small, as they sort events by session or sessions by customer."""
        return with_small_tasks(self.warehouse.root.spark)

    def _refresh(self, names: Sequence[str]) -> None:
        """Stage full table rebuilds, validate them and publish atomically. Record the attempt whatever its outcome."""
        published = self.warehouse.snapshot()
        draft = published.draft(names)
        try:
            for name in names:
                with scratch_scope():
                    draft.table(name).rewrite(
                        self.build(name, DateRange(), draft),
                        **_WRITE_OPTIONS.get(name, {}),
                    )
            if self.run.mode == LoadMode.FULL and not self.run.allow_emptying:
                non_empty_tables = (
                    name for name in names if published.table(name).has_rows()
                )
                if emptied_tables := [
                    name
                    for name in non_empty_tables
                    if not draft.table(name).has_rows()
                ]:
                    raise RefreshRejectedError(
                        f"the refresh would empty {', '.join(emptied_tables)}"
                    )
        except Exception as error:
            outcome = (
                "rejected" if isinstance(error, RefreshRejectedError) else "failed"
            )
            published.record(
                outcome,
                run=self.run.name,
                reason=f"{type(error).__name__}: {error}"[:_MAX_REASON_LENGTH],
            )
            raise
        draft.record("published", run=self.run.name)

    def _close_stopped_runs(self, names: Sequence[str]) -> None:
        """Mark interrupted runs and backfills of these tables as complete, since a full refresh supersedes them."""
        for name, journal_dir in product(names, _JOURNALS):
            journal = self.warehouse.root / journal_dir / name
            for run_name in journal.unfinished("begun", "stored"):
                journal.record(f"{run_name}.stored", {"by": self.run.name})

    def _require_inputs(self) -> None:
        """Fail fast on a missing or partially written input, which would cause data loss in downstream tables."""
        selected_tables = TABLE_SELECTIONS[self.run.select]
        if "sessions_grouped" in selected_tables:
            if self.shards is None:
                raise ValueError(
                    "sessions_grouped is built from shards, but none are given"
                )
            if not self.shards.partitions() and (
                self.warehouse.sessions_grouped.newest() or not self.shards.exists()
            ):
                raise FileNotFoundError(
                    f"there are no shards in {self.shards.folder.path}"
                )
        for name in selected_tables:
            if (
                self.run.mode == LoadMode.BACKFILL
                and not self.warehouse.table(name).exists()
            ):
                raise FileNotFoundError(
                    f"{name} has not been loaded, so there is no day of it to rebuild"
                )
            for source in (
                source
                for source in TABLE_DEPENDENCIES.get(name, ())
                if source not in selected_tables
            ):
                if not self.warehouse.table(source).exists():
                    raise FileNotFoundError(
                        f"{name} is built from {source}, which has not been loaded"
                    )
                for journal_dir in _JOURNALS:
                    if unfinished_runs := (
                        self.warehouse.root / journal_dir / source
                    ).unfinished("begun", "stored"):
                        raise ValueError(
                            f"{name} is built from {source}, which run {unfinished_runs[0]} has left unfinished"
                        )

    def _begin(self, name: str) -> date | None:
        """Record and return this run's watermark for a table, or read it from the journal when resuming."""
        journal = self.journal / name
        table = self.warehouse.table(name)
        entry = journal.note(f"{self.run.name}.begun")
        if entry is None:
            watermark = None
            if self.run.mode == LoadMode.INCREMENTAL and isinstance(
                table, DatePartitionedTable
            ):
                # A run that was never resumed may have left gaps, so rewind to its watermark.
                unfinished_entries = (
                    journal.note(f"{run_name}.begun")
                    for run_name in journal.unfinished("begun", "stored")
                )
                max_date = str(
                    self.run.today if self.run.ignore_future_days else date.max
                )
                candidates = [
                    table.newest(lambda day: day <= max_date),
                    *(prior["newest_day"] for prior in unfinished_entries),
                ]
                watermark = None if None in candidates else min(candidates)
            entry = {**vars(self.run), "newest_day": watermark}
            journal.record(f"{self.run.name}.begun", entry)
        return entry["newest_day"] and date.fromisoformat(entry["newest_day"])

    def _finish(self, name: str) -> None:
        """Mark a table as complete for this run and for any abandoned runs whose dates it has covered."""
        journal = self.journal / name
        for run_name in journal.unfinished("begun", "stored"):
            if journal.note(f"{run_name}.begun")["execution_date"] in (
                None,
                str(self.run.execution_date),
            ):
                journal.record(f"{run_name}.stored", {"by": self.run.name})

    def _days_to_replace(self, name: str, watermark: date | None) -> DateRange:
        if self.run.mode == LoadMode.BACKFILL:
            return DateRange(self.run.execution_date, self.run.execution_date)
        if watermark is None:
            return DateRange()
        return DateRange(
            watermark if name == "sessions_grouped" else watermark - ONE_DAY
        )

    def _store(self, name: str, days: DateRange) -> Iterator[Commit]:
        snapshot = self.warehouse.snapshot()
        batch_size = self.run.days_per_commit
        table = snapshot.table(name)
        options = _WRITE_OPTIONS.get(name, {})
        if days == DateRange() or not isinstance(table, DatePartitionedTable):
            self._refresh([name])
        elif batch_size is None:
            table.replace(self.build(name, days, snapshot), **options)
        else:
            df = materialize(self.build(name, days, snapshot))
            partition_dates = [
                date.fromisoformat(day) for day in table.partitions_of(df)
            ]
            for start in range(0, len(partition_dates), batch_size):
                batch = partition_dates[start : start + batch_size]
                table.replace(
                    df.where(DateRange(batch[0], batch[-1]).holds(table.partition)),
                    **options,
                )
                yield Commit(name, finished=False)

    def _group_sessions(self, days: DateRange) -> DataFrame:
        run = self.run
        shard_range = self._shard_days(days)
        events = self.read_events(
            max(shard_range.first, run.start_date), min(shard_range.last, run.today)
        )
        sessions_df = with_session_date(
            sessions.group_stored_sessions(
                stage_events(events, run.start_date, run.today), events
            )
        )
        return (
            sessions_df.where(days.holds(SESSION_DATE))
            if run.look_back
            else sessions_df
        )

    def _shard_days(self, days: DateRange) -> DateRange:
        """Return the range of shard dates needed to build the sessions for ``days``."""
        run = self.run
        margin = ONE_DAY * run.look_back
        if run.mode == LoadMode.BACKFILL:
            return DateRange(days.first - margin, days.last + margin)
        if days != DateRange():
            return DateRange(days.first - margin, run.today - ONE_DAY)
        # A scheduled run defers today's incomplete shard until tomorrow, even on the initial load.
        return (
            DateRange(last=run.today - ONE_DAY)
            if run.mode == LoadMode.INCREMENTAL and run.look_back
            else DateRange()
        )
