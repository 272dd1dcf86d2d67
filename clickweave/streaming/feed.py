"""The live feed as a streaming source, and the arrival-time watermark that its jobs use to finalize results."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import SECOND, format_interval
from clickweave.sources.schemas import LIVE_EVENT
from clickweave.storage.folders import Folder

_MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class LiveFeed:
    """A landing folder that receives live events as Parquet files, in ``arrived_at`` order."""

    folder: Folder

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream files as they arrive. Set ``max_files`` per micro-batch only if files never overlap in time."""
        reader = self.folder.spark.readStream.schema(LIVE_EVENT)
        return (
            reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        ).parquet(self.folder.path)

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.folder.path)

    def heartbeat(self, now: datetime) -> None:
        """Advance an idle feed's watermark by signaling that all arrivals before ``now`` have been delivered."""
        self.append(
            self.folder.spark.range(1, numPartitions=1).select(
                F.lit(now).alias("arrived_at")
            )
        )

    def close(self) -> None:
        """Signal the end of the stream, so that jobs flush all pending results."""
        self.heartbeat(_MAX_TIMESTAMP)


def arrives_within(lateness: int) -> Column:
    """Return whether a row arrived at most ``lateness`` microseconds after its event time; null for a heartbeat."""
    return F.col("event_timestamp") >= F.unix_micros("arrived_at") - lateness


def with_arrival_watermark(
    events: DataFrame, feed: DataFrame, lateness: int
) -> DataFrame:
    """Add ``event_time`` to ``events`` from ``feed``, with a watermark that trails arrival time by ``lateness``.

    A watermark on the event times themselves would let one device with a fast clock close all windows
    early. Instead, the watermark comes from a branch that reads the arrival times and emits no rows. No event
    that satisfies ``arrives_within(lateness)`` can then fall behind it. The branch reports each micro-batch's
    total and late row counts as the observed metric ``arrivals`` in the query progress.
    """
    watermark_branch = (
        feed.select(
            F.col("arrived_at").alias("event_time"),
            arrives_within(lateness).alias("timely"),
        )
        # The extra second keeps an event that is exactly ``lateness`` late ahead of the watermark.
        .withWatermark("event_time", format_interval(lateness + SECOND))
        # ``observe`` blocks predicate pushdown, so downstream filters cannot hide arrivals from the watermark.
        .observe(
            "arrivals",
            F.count("timely").alias("rows"),
            F.count_if(~F.col("timely")).alias("too_late"),
        )
        .select("event_time")
        .where("event_time IS NULL")
    )
    timestamped_events = events.withColumn(
        "event_time", F.timestamp_micros("event_timestamp")
    )
    return watermark_branch.unionByName(timestamped_events, allowMissingColumns=True)
