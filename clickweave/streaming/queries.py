"""Query entry points for the streaming jobs. Each replays a dataset's events in several batches."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.marts.queries import STAGED_COLUMNS
from clickweave.sources.inputs import DatasetLike, Dataset, read_input
from clickweave.spark import clone_session
from clickweave.storage.folders import resolve_output_folder
from clickweave.streaming import live_jobs, shard_jobs
from clickweave.streaming.replay import (
    NUM_REPLAY_BATCHES,
    split_by_arrival,
    split_by_shard,
    replay_feed,
    replay_shards,
)


def stream_stage_events(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Stage shard files as they arrive, appending each event exactly once across restarts."""
    data = Dataset.of(data)
    job = shard_jobs.StagedEvents(
        resolve_output_folder(spark, output_dir), data.start_date, data.today
    )
    return replay_shards(job, _split_export_into_batches(spark, data)).select(
        *STAGED_COLUMNS
    )


def stream_sessions(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Upsert sessions as shard files arrive, updating existing sessions that later files extend."""
    data = Dataset.of(data)
    job = shard_jobs.SessionsJob(
        resolve_output_folder(spark, output_dir), data.start_date, data.today
    )
    return replay_shards(job, _split_export_into_batches(spark, data)).select(
        "fpc_id",
        "session_id",
        "customer_id",
        "session_start_at",
        "session_engaged",
        "session_engagement_time",
        "session_source",
        "session_medium",
        "session_channel_grouping",
        "newsletter_subscription",
        "transactions",
        "transaction_value",
    )


def stream_channel_performance(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Update the daily channel table from daily files and then late-arriving files, correcting published dates."""
    data = Dataset.of(data)
    job = shard_jobs.ChannelPerformanceJob(
        resolve_output_folder(spark, output_dir), data.start_date, data.today
    )
    daily_batches = _split_export_into_batches(spark, data, NUM_REPLAY_BATCHES - 1)
    return replay_shards(job, [*daily_batches, read_input(spark, data, "late_events")])


def stream_event_dedup(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once live feed, quarantining events that arrive more than three days late."""
    job = live_jobs.EventDedupJob(resolve_output_folder(spark, output_dir))
    events = replay_feed(job, split_by_arrival(read_input(spark, data, "live_events")))
    return events.select("user_pseudo_id", "user_id", "event_timestamp", "event_name")


def stream_device_owner(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Map each live feed device to its last signed-in customer. Devices with over three customers have no owner."""
    job = live_jobs.DeviceOwnerJob(resolve_output_folder(spark, output_dir))
    return replay_feed(job, split_by_arrival(read_input(spark, data, "live_events")))


def stream_active_devices(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Count the live feed's active devices per country in 30-minute windows that slide every five minutes."""
    job = live_jobs.ActiveDevicesJob(resolve_output_folder(spark, output_dir))
    return replay_feed(
        job, split_by_arrival(read_input(spark, data, "live_events"))
    ).drop("date")


def stream_visit_windows(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the live feed into visits per device, using a 30-minute inactivity gap."""
    job = live_jobs.VisitWindowsJob(resolve_output_folder(spark, output_dir))
    return replay_feed(
        job, split_by_arrival(read_input(spark, data, "live_events"))
    ).drop("date")


def stream_cart_to_purchase(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Classify each cart addition in the live feed as purchased within an hour or abandoned."""
    job = live_jobs.CartOutcomesJob(resolve_output_folder(spark, output_dir))
    return replay_feed(
        job, split_by_arrival(read_input(spark, data, "live_events"))
    ).drop("date")


def _split_export_into_batches(
    spark: SparkSession, data: Dataset, parts: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split the export by shard, with enough partitions to use every core even if a batch spans only a few files."""
    scan_conf = {
        "spark.sql.files.minPartitionNum": str(
            parts * spark.sparkContext.defaultParallelism
        )
    }
    return split_by_shard(
        read_input(clone_session(spark, scan_conf), data, "web_events"),
        data.start_date,
        data.today,
        parts,
    )
