"""The event export as a table partitioned by daily shard."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import (
    explode_date_range,
    is_valid_shard_suffix,
    shard_suffix,
)
from clickweave.sources.schemas import EVENT, SHARD_EVENT
from clickweave.storage.folders import Folder
from clickweave.storage.tables import (
    PartitionedTable,
    coalesce_for_writing,
    is_clustered,
)


class Shards(PartitionedTable):
    """Events in ``table_suffix=yyyyMMdd`` folders, read with the declared schema."""

    def __init__(self, folder: Folder, schema: str = SHARD_EVENT):
        super().__init__(folder, schema, "table_suffix")

    @classmethod
    def lay_out(
        cls,
        events: DataFrame,
        folder: Folder,
        small_task_events: DataFrame | None = None,
    ) -> "Shards":
        """Write events partitioned by shard, overwriting the contents of ``folder``.

        ``small_task_events`` holds the same events, read in small tasks to avoid stragglers. It is written
        instead, unless its tasks hold too few events per shard and would produce small files.
        """
        shards = cls(folder)
        if small_task_events is not None and is_clustered(
            small_task_events, shards.partition
        ):
            shards.rewrite(small_task_events, clustered=True)
        else:
            events, clustered = coalesce_for_writing(events, shards.partition)
            shards.rewrite(events, clustered=clustered)
        return shards

    def deliver(self, events: DataFrame) -> None:
        """Append materialized events to their shards as new files."""
        events, clustered = coalesce_for_writing(events, self.partition)
        self.append(events, clustered=clustered)

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the shards from ``start_date`` through ``end_date``, pruning all other partitions."""
        start_suffix = shard_suffix(start_date)
        end_suffix = shard_suffix(end_date)
        return self.read_partitions(lambda suffix: start_suffix <= suffix <= end_suffix)

    def newest_day(self) -> str | None:
        """Return the latest shard suffix that is a valid date and has readable rows."""
        reader = self.folder.spark.read.schema(self.schema).option(
            "ignoreCorruptFiles", "true"
        )
        days = sorted(filter(is_valid_shard_suffix, self.partitions()), reverse=True)
        paths = {day: (self.folder / f"{self.partition}={day}").path for day in days}
        return next(
            (day for day, path in paths.items() if not reader.parquet(path).isEmpty()),
            None,
        )

    def stream(
        self, max_files: int | None = None, max_bytes: int | None = None
    ) -> DataFrame:
        """Stream shard files as they arrive, limiting each micro-batch by ``max_files`` or else ``max_bytes``."""
        # Spark expects the partition column last in the schema, even if no shard has arrived yet.
        reader = self.folder.spark.readStream.schema(f"{EVENT}, table_suffix string")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        elif max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(self.folder.path)


def compute_daily_volumes(
    shards: Shards, start_date: date, end_date: date
) -> DataFrame:
    """Compute the event count, device count and time range of each daily shard. Missing shards get zero counts."""
    event_time = F.timestamp_micros("event_timestamp")
    volumes = (
        shards.read_days(start_date, end_date)
        .groupBy("table_suffix")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_pseudo_id").alias("devices"),
            F.min(event_time).alias("first_event_at"),
            F.max(event_time).alias("last_event_at"),
        )
    )
    days = shards.folder.spark.range(1).select(
        explode_date_range(start_date, end_date).alias("day")
    )
    expected_shards = days.select(
        F.date_format("day", "yyyyMMdd").alias("table_suffix")
    )
    return expected_shards.join(volumes, "table_suffix", "left").fillna(
        0, ["events", "devices"]
    )
