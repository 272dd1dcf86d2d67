"""Tests that the core model's physical plans keep the properties they need to scale."""

import re

import pytest
from pyspark.sql import functions as F

from clickweave.defaults import TODAY
from clickweave.marts import channels, customers, queries, sessions
from clickweave.marts.loading import load_attributed, load_sessions
from clickweave.operators.joins import join_lookup
from clickweave.spark import override_settings

# The JVM interprets methods whose bytecode exceeds this many bytes instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def data_dir(tables):
    return tables("sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_channel_performance_prunes_shards_and_columns(spark, data_dir, plan_of):
    plan = plan_of(channels.channel_performance(load_sessions(spark, data_dir)))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "GreaterThanOrEqual(table_suffix,20210101)" in plan
    assert not re.search(
        "items|geo|device|traffic_source|user_id|transaction_id", read_schema
    )


def test_sessions_scan_once_without_joins_and_limit_lists_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(load_sessions(spark, data_dir, sessions.LISTS), "simple")
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 3)
    assert "row_number(), 100, Partial" in plan
    assert not re.search("Join|Python", plan)


def test_profiles_limit_sessions_per_customer_before_shuffle(spark, data_dir, plan_of):
    attributed_df = load_attributed(spark, data_dir, *customers.PROFILE_INPUT_COLUMNS)
    plan = plan_of(customers.customer_profiles(attributed_df, TODAY), "simple")
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (3, 4)
    assert "row_number(), 200, Partial" in plan
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_top_items_avoid_per_view_maps_and_interpreted_expressions(
    spark, data_dir, plan_of
):
    plan = plan_of(
        customers.get_top_items(load_attributed(spark, data_dir, sessions.INTERACTIONS))
    )
    collect_list_args = re.findall(r"partial_collect_list\((.*?), 0, 0\)", plan)
    assert len(collect_list_args) == 3 and all(
        re.fullmatch(r"\w+#\d+", arg) for arg in collect_list_args
    )
    assert "map(" not in plan


def test_generated_methods_stay_below_jit_size_limit(spark, data_dir, plan_of):
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            load_sessions(spark, data_dir, sessions.LISTS),
            queries.event_param_lookup(spark, data_dir),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")
            )
            assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_join_lookup_uses_skew_join_when_too_large_to_broadcast(spark, plan_of):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
    }
    facts_df = spark.range(90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    with override_settings(spark, skew_join_settings):
        joined_df = join_lookup(facts_df, facts_df.groupBy("key").count(), "key").agg(
            F.max("value"), F.max("count")
        )
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df, "simple")
