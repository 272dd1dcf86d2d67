"""Streaming jobs that update the core tables as shard files arrive. Events are never dropped for arriving late."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickweave.defaults import START_DATE
from clickweave.marts import schemas
from clickweave.marts.channels import channel_performance
from clickweave.marts.sessions import extract_event_values
from clickweave.marts.staging import stage_events
from clickweave.marts.warehouse import DatePartitionedTable
from clickweave.plans.merges import SessionStore
from clickweave.sources.schemas import SHARD_EVENT
from clickweave.storage.folders import Folder, materialize
from clickweave.storage.tables import Table
from clickweave.streaming.jobs import StreamJob, for_each_batch

# The file sink sorts each task's events by shard, and in memory they take about 30 times their on-disk size.
_STAGED_BYTES_PER_CORE = 16 << 20


class StagedEvents(StreamJob):
    """Append each staged event exactly once, with all its columns, to a table partitioned by shard."""

    def __init__(
        self, folder: Folder, start_date: date = START_DATE, end_date: date = date.max
    ):
        schema = f"{SHARD_EVENT}, fpc_id string, session_id string, traffic_type string"
        super().__init__(folder, Table(folder / "staged_events", schema))
        self.shard_days = (start_date, end_date)

    def batch_bytes(self) -> int:
        return (
            _STAGED_BYTES_PER_CORE * self.folder.spark.sparkContext.defaultParallelism
        )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return self._append(stage_events(source, *self.shard_days), "table_suffix")


class SessionsJob(StreamJob):
    """Incrementally update the session table so that it matches a full rebuild over all events read so far.

    Sessions never close, so Spark could never evict them from the state store. The table holds the state instead.
    """

    table: SessionStore

    def __init__(
        self, folder: Folder, start_date: date = START_DATE, end_date: date = date.max
    ):
        super().__init__(folder, SessionStore(folder / "fct_sessions"))
        self.shard_days = (start_date, end_date)

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        # Column pruning does not cross foreachBatch, so extract the needed values from the nested events first.
        return for_each_batch(
            extract_event_values(stage_events(source, *self.shard_days)), self._store
        )

    def _store(self, event_values: DataFrame, batch_id: str) -> None:
        self.table.merge_values(event_values, batch_id)


class ChannelPerformanceJob(SessionsJob):
    """Merge each batch into the session table, then publish channel performance for the affected dates."""

    @property
    def published(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.folder / "fct_channel_performance",
            schemas.FCT_CHANNEL_PERFORMANCE,
            "date",
        )

    def read(self) -> DataFrame:
        return self.published.read().select(*schemas.FCT_CHANNEL_PERFORMANCE)

    def _store(self, event_values: DataFrame, batch_id: str) -> None:
        # A retried merge is a no-op that returns the same dates, so the job recovers from a failure between the writes.
        affected_dates = set(self.table.merge_values(event_values, batch_id))
        sessions = self.table.read_partitions(lambda day: day in affected_dates)
        self.published.replace(
            materialize(channel_performance(sessions)), covering=affected_dates
        )
