"""Tests that loads read events and sessions in small partitions, regardless of daily volume."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickweave.marts import customers, identity
from clickweave.marts.warehouse import DateRange, Warehouse, with_session_date
from clickweave.plans import queries
from clickweave.plans.daily import DailyLoad, RunConfig
from clickweave.sources.shards import Shards
from clickweave.spark import override_settings
from clickweave.storage.folders import Folder, materialize
from tests.builders import NOON, make_event, make_events_df, make_session_facts_df

NUM_EVENTS = 50_000


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    """Write one shard as a single file, padded to about 50 MB with long synthetic customer IDs."""
    padding = F.concat(
        *(F.sha2(F.expr(f"string(id * 8 + {part})"), 512) for part in range(8))
    )
    events_df = spark.range(NUM_EVENTS, numPartitions=1).crossJoin(
        F.broadcast(make_events_df(spark, [make_event()]))
    )
    store = Shards(Folder(spark, str(tmp_path_factory.mktemp("shards"))))
    store.rewrite(events_df.withColumn("user_id", padding).drop("id"), clustered=True)
    return store


def count_rows_per_partition(df):
    return [
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_single_shard_can_be_read_in_parallel(spark, shards):
    with override_settings(spark, {"spark.sql.files.minPartitionNum": "12"}):
        row_counts = count_rows_per_partition(shards.read())
    assert sum(row_counts) == NUM_EVENTS and len(row_counts) >= 8


def test_load_splits_large_shard_into_small_partitions_on_single_core(
    spark, shards, folder
):
    day = NOON.date()
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    with override_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        row_counts = count_rows_per_partition(
            DailyLoad(shards, Warehouse(folder), RunConfig(day)).read_events(day, day)
        )
    assert sum(row_counts) == NUM_EVENTS and max(row_counts) < NUM_EVENTS / 2
    assert spark.conf.get(config_key) == original_value


def test_replay_splits_large_export_into_small_partitions_on_single_core(
    spark, shards, folder, monkeypatch
):
    writer = shards.read().coalesce(1).write.option("parquet.block.size", 4 << 20)
    writer.parquet((folder / "web_events.parquet").path)
    monkeypatch.setattr(queries, "run_daily", lambda *args: None)
    with override_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        queries.sessions_incremental(spark, folder.path, folder.path)
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in Path(folder.path).glob("shards/*/*.parquet")
    ]
    assert sum(row_counts) == NUM_EVENTS and max(row_counts) < NUM_EVENTS / 2


def test_profiles_are_built_from_small_partitions_on_single_core(
    spark, shards, folder, monkeypatch
):
    warehouse = Warehouse(folder)
    session_df = make_session_facts_df(spark, [make_event(user="c1")])
    browsers_df = shards.read().selectExpr("user_id AS browser")
    warehouse.replace(
        "fct_sessions",
        with_session_date(
            browsers_df.crossJoin(F.broadcast(session_df.drop("browser")))
        ),
    )
    warehouse.replace("dim_customer_identity", identity.customer_identities(session_df))
    monkeypatch.setattr(
        customers,
        "customer_profiles",
        lambda attributed_df, today: materialize(attributed_df),
    )
    with override_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        row_counts = count_rows_per_partition(
            DailyLoad(shards, warehouse, RunConfig(NOON.date())).build(
                "dim_customer", DateRange(), warehouse
            )
        )
    assert sum(row_counts) == NUM_EVENTS and max(row_counts) < NUM_EVENTS / 2
