"""Test that rows already clustered by shard are written without a shuffle."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickweave.marts.warehouse import Warehouse
from clickweave.plans.daily import DailyLoad, LoadMode, RunConfig
from clickweave.sources.inputs import Dataset
from clickweave.sources.shards import Shards
from clickweave.spark import with_settings
from clickweave.streaming import queries
from clickweave.streaming.replay import replay_shards
from clickweave.streaming.shard_jobs import StagedEvents
from tests.builders import DAY, NOON, make_event, make_events_df
from tests.comparison import assert_same_rows
from tests.traffic import measure_shuffle_bytes

NUM_EVENTS = 24_000


def make_stored_events(folder, day_offset_expr=f"id div {NUM_EVENTS // 2}"):
    """Return distinct Parquet-backed events for one device, sharded by ``day_offset_expr``, a SQL expression over ``id``."""
    spark = folder.spark
    path = (folder / "events").path
    overrides = {
        "table_suffix": F.expr(f"string(20210310 + {day_offset_expr})"),
        "event_timestamp": F.xxhash64("id"),
    }
    df = spark.range(NUM_EVENTS, numPartitions=1).crossJoin(
        F.broadcast(make_events_df(spark, [make_event()]))
    )
    df.withColumns(overrides).drop("id").write.parquet(path)
    return spark.read.parquet(path)


def test_clustered_events_are_written_without_shuffle(spark, folder):
    events = make_stored_events(folder)
    key_cols = ("table_suffix", "event_timestamp")
    assert (
        measure_shuffle_bytes(spark, lambda: Shards.lay_out(events, folder / "shards"))
        < NUM_EVENTS
    )
    assert_same_rows(
        Shards(folder / "shards").read().select(*key_cols), events.select(*key_cols)
    )


def test_unclustered_events_are_written_to_one_file_per_shard(folder):
    shards = Shards.lay_out(
        make_stored_events(folder, "id % 4").repartition(4), folder / "shards"
    )
    assert len(list(Path(shards.folder.path).glob("*/*.parquet"))) == 4


def test_unclustered_events_fall_back_to_larger_tasks_without_shuffle(spark, folder):
    events = make_stored_events(folder, "id % 4")
    events.repartition(4).write.parquet((folder / "parts").path)
    split_events = spark.read.parquet((folder / "parts").path)
    assert (
        measure_shuffle_bytes(
            spark, lambda: Shards.lay_out(events, folder / "shards", split_events)
        )
        < NUM_EVENTS
    )
    assert len(list(Path(folder.path).glob("shards/*/*.parquet"))) == 4
    assert Shards(folder / "shards").read().count() == NUM_EVENTS


def make_unordered_events(spark, num_events):
    """Return distinct events in four partitions per core, each split evenly between two shards."""
    overrides = {
        "table_suffix": F.expr("string(20210310 + id % 2)"),
        "event_timestamp": F.xxhash64("id"),
    }
    ids = spark.range(
        num_events, numPartitions=4 * spark.sparkContext.defaultParallelism
    )
    return (
        ids.crossJoin(F.broadcast(make_events_df(spark, [make_event()])))
        .withColumns(overrides)
        .drop("id")
    )


def deliver(events, folder):
    Shards(folder).deliver(events)


@pytest.mark.parametrize("store", [Shards.lay_out, deliver])
def test_large_unordered_input_is_written_to_evenly_sized_files_without_shuffle(
    spark, folder, store
):
    num_cores = spark.sparkContext.defaultParallelism
    key_cols = ("table_suffix", "event_timestamp")
    events = make_unordered_events(spark, 10_000 * num_cores)
    assert (
        measure_shuffle_bytes(spark, lambda: store(events, folder)) < 10_000 * num_cores
    )
    assert [
        pq.read_metadata(path).num_rows
        for path in Path(folder.path).glob("*/*.parquet")
    ] == [5000] * 2 * num_cores
    assert_same_rows(Shards(folder).read().select(*key_cols), events.select(*key_cols))


def test_small_unordered_input_is_shuffled_into_one_file_per_shard(spark, folder):
    num_events = 8000 * spark.sparkContext.defaultParallelism
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: Shards.lay_out(make_unordered_events(spark, num_events), folder),
        )
        > num_events
    )
    assert [
        pq.read_metadata(path).num_rows
        for path in Path(folder.path).glob("*/*.parquet")
    ] == [num_events // 2] * 2


def test_parquet_statistics_are_written_only_for_filterable_columns(spark, folder):
    Shards.lay_out(
        make_events_df(spark, [make_event(source="Bing", items=["i1"])]), folder
    )
    (path,) = Path(folder.path).glob("*/*.parquet")
    columns = pq.read_metadata(path).row_group(0).to_dict()["columns"]
    has_statistics = {
        column["path_in_schema"]: column["is_stats_set"] for column in columns
    }
    assert has_statistics == {
        name: not name.startswith(("event_params.", "items."))
        for name in has_statistics
    }


def test_write_settings_do_not_leak_into_shared_session(spark):
    max_records_key = "spark.sql.files.maxRecordsPerFile"
    time_zone_key = "spark.sql.session.timeZone"
    with with_settings(spark.range(3), {max_records_key: "77"}) as df:
        assert (
            df.count(),
            df.sparkSession.conf.get(max_records_key),
            spark.conf.get(max_records_key, None),
        ) == (3, "77", None)
        assert df.sparkSession.conf.get(time_zone_key) == spark.conf.get(time_zone_key)


def test_apply_once_rewrites_clustered_rows_without_shuffle(spark, folder):
    shards = Shards.lay_out(make_stored_events(folder), folder / "shards")
    remaining = shards.read().where("event_timestamp % 10 <> 0")
    expected = remaining.count()
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: shards.apply_once(
                "erase", lambda: (remaining, shards.partitions())
            ),
        )
        < NUM_EVENTS
    )
    assert shards.read().count() == expected


def test_multi_commit_catch_up_writes_session_facts_without_shuffle(spark, folder):
    day_start_micros = F.expr(
        "unix_date(to_date(table_suffix, 'yyyyMMdd')) * 86400000000"
    )
    overrides = {
        "user_pseudo_id": F.col("event_timestamp").cast("string"),
        "event_timestamp": day_start_micros,
    }
    shards = Shards.lay_out(
        make_stored_events(folder).withColumns(overrides), folder / "shards"
    )
    warehouse = Warehouse(folder)
    first_day = NOON.date()
    second_day = NOON.date() + DAY

    def load_table(table_name, today, **options):
        list(
            DailyLoad(
                shards, warehouse, RunConfig(today, select=table_name, **options)
            ).commits()
        )

    for table_name, today in (
        ("sessions_grouped", first_day),
        ("fct_sessions", first_day),
        ("sessions_grouped", second_day),
    ):
        load_table(table_name, today, mode=LoadMode.FULL)
    assert (
        measure_shuffle_bytes(
            spark, lambda: load_table("fct_sessions", second_day, days_per_commit=1)
        )
        < NUM_EVENTS
    )
    daily_counts = warehouse.fct_sessions.read().groupBy("session_date").count()
    assert dict(daily_counts.collect()) == {
        first_day: NUM_EVENTS // 2,
        second_day: NUM_EVENTS // 2,
    }


def test_replay_delivers_clustered_events_without_shuffle(spark, folder):
    events = make_stored_events(folder)
    job = StagedEvents(folder)
    assert (
        measure_shuffle_bytes(spark, lambda: replay_shards(job, [events])) < NUM_EVENTS
    )
    assert job.read().count() == NUM_EVENTS


def test_each_replay_batch_has_one_partition_per_core(spark, folder, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    events = spark.range(3 * num_cores, numPartitions=3 * num_cores).crossJoin(
        F.broadcast(make_events_df(spark, [make_event()]))
    )
    # Use synthetic IDs of increasing length, since Spark assigns similarly sized files to the same task.
    overrides = {
        "table_suffix": F.expr(f"string(20210310 + id div {num_cores})"),
        "user_id": F.expr("repeat('x', int(id) * 9)"),
    }
    events.withColumns(overrides).drop("id").write.parquet(
        (folder / "web_events.parquet").path
    )

    def record_partition_counts(job, batches):
        partition_counts.extend(
            batch.select(F.spark_partition_id()).distinct().count() for batch in batches
        )
        return job.read()

    monkeypatch.setattr(queries, "replay_shards", record_partition_counts)
    queries.stream_sessions(
        spark, Dataset(folder.path, NOON.date(), NOON.date() + 3 * DAY)
    )
    assert partition_counts == [num_cores] * 3
