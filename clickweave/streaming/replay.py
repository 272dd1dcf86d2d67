"""Replay recorded events through a streaming job to reproduce its output.

Events are delivered in batches. After each batch, the job resumes from its checkpoint, processes the new data and stops.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import shard_suffix
from clickweave.sources.shards import Shards
from clickweave.storage.folders import Folder, scratch_folder
from clickweave.streaming.feed import LiveFeed
from clickweave.streaming.jobs import StreamJob

NUM_REPLAY_BATCHES = 3


def replay_shards(job: StreamJob, batches: Iterable[DataFrame]) -> DataFrame:
    """Replay event batches as shard files through a new job and return its final output."""
    shards = Shards(_create_input_folder(job))
    for batch_df in batches:
        shards.deliver(batch_df)
        job.catch_up(shards.stream(max_bytes=job.batch_bytes()))
    return job.read()


def replay_feed(job: StreamJob, batches: Sequence[DataFrame]) -> DataFrame:
    """Replay a feed through a new job, closing the feed after the last batch, and return the job's output."""
    feed = LiveFeed(_create_input_folder(job))
    for batch_number, batch_df in enumerate(batches, 1):
        feed.append(batch_df)
        if batch_number == len(batches):
            feed.close()
        job.catch_up(feed.stream())
    return job.read()


def split_by_shard(
    events: DataFrame,
    start_date: date,
    end_date: date,
    num_batches: int = NUM_REPLAY_BATCHES,
) -> list[DataFrame]:
    """Split all events into batches in shard order, with boundaries evenly spaced over the date range."""
    boundaries = [
        shard_suffix(start_date + (end_date - start_date) * i // num_batches)
        for i in range(1, num_batches)
    ]
    return _cut(events, F.col("table_suffix"), boundaries)


def split_by_arrival(
    live_events: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split all live events into batches in arrival order, each covering an equal time interval."""
    arrival_micros = F.unix_micros("arrived_at")
    start, end = live_events.agg(
        F.zeroifnull(F.min(arrival_micros)), F.zeroifnull(F.max(arrival_micros))
    ).first()
    return _cut(
        live_events,
        arrival_micros,
        [start + (end - start) * i // num_batches for i in range(1, num_batches)],
    )


def _cut(
    df: DataFrame, split_column: Column, boundaries: Iterable[str | int]
) -> list[DataFrame]:
    batches = []
    for boundary in boundaries:
        batches.append(df.where(split_column < boundary))
        df = df.where(split_column >= boundary)
    return [*batches, df]


def _create_input_folder(job: StreamJob) -> Folder:
    if job.has_run():
        raise FileExistsError(
            f"a replay would count events twice: a job has already run in {job.folder.path}"
        )
    return scratch_folder(job.folder.spark, "inbox")
