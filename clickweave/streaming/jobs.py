"""Base class and helpers for streaming jobs: output table, checkpointing, and start and resume logic."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickweave.spark import override_settings
from clickweave.storage.folders import Folder, scratch_scope
from clickweave.storage.tables import Table

# Merge session windows within each partition before the shuffle sends a high-volume device's events to one task.
_STREAM_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class StreamJob(ABC):
    """A job that updates ``table`` from a stream. Restarted on the same folder, it resumes from its checkpoint."""

    def __init__(self, folder: Folder, table: Table):
        self.folder, self.table = folder, table
        self._checkpoint = folder / "checkpoints" / type(self).__name__

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``; without one, drain the source and stop."""
        if self.table.exists() and not self.has_run():
            raise FileExistsError(
                f"{self.table.folder.path} holds a table that this job has no checkpoint for"
            )
        writer = self._writer(source).option(
            "checkpointLocation", self._checkpoint.path
        )
        with override_settings(self.folder.spark, _STREAM_SETTINGS):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, source: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(source).awaitTermination()

    def batch_bytes(self) -> int | None:
        """Return the preferred input bytes per micro-batch, or ``None`` if larger batches are always better."""
        return None

    def has_run(self) -> bool:
        return self._checkpoint.exists()

    def read(self) -> DataFrame:
        """Read the output written so far."""
        return self.table.read()

    @abstractmethod
    def _writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the job's transformation and sink."""

    def _append(self, rows: DataFrame, *partition_cols: str) -> DataStreamWriter:
        """Append to the table through Spark's file sink, whose metadata log gives exactly-once output."""
        return (
            rows.writeStream.format("parquet")
            .option("path", self.table.folder.path)
            .partitionBy(*partition_cols)
        )


def for_each_batch(
    rows: DataFrame, write_batch: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows to ``write_batch``, with an ID that is stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, f"batch-{batch_id}")

    return rows.writeStream.outputMode("update").foreachBatch(process_batch)
