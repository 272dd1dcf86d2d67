"""Tests comparing the generic operators with brute-force reference implementations."""

import statistics
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickweave.operators.graphs import connected_components, page_rank
from clickweave.operators.itemsets import find_frequent_itemsets
from clickweave.operators.quantiles import exact_median
from clickweave.operators.sequences import (
    SLICE_DURATION,
    add_window_columns,
    slice_by_range,
    order_by_time,
)
from clickweave.operators.similarity import find_similar_sets
from clickweave.spark import override_settings
from tests import brute_force
from tests.builders import MICROSECOND, NOON, table
from tests.comparison import assert_same_rows, collect_tuples


@pytest.mark.parametrize("newest_first", [False, True])
def test_sliced_windows_match_native_window(spark, newest_first):
    rng = Random(1)
    keys = ["hot"] * 6 + [None, *"abc"]
    timestamps = [
        NOON + tenths * SLICE_DURATION // 10 * MICROSECOND for tenths in range(90)
    ]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), n, rng.choice([None, n]))
        for n in range(200)
    ]
    rows = table(spark, "key string, time timestamp, tie int, value bigint", rows)
    ordering = order_by_time(["key"], "time", "tie", newest_first=newest_first)
    value = F.col("value")
    key_window = Window.partitionBy("key").orderBy(*ordering.order)
    native_exprs = {
        "a": F.sum(F.zeroifnull(value)),
        "b": F.last(value, True),
        "c": F.lag(value),
        "d": F.lead(value),
    }
    assert_same_rows(
        add_window_columns(
            rows,
            ordering,
            totals={"a": value},
            latest={"b": value},
            previous={"c": value},
            following={"d": value},
        ),
        rows.withColumns(
            {name: expr.over(key_window) for name, expr in native_exprs.items()}
        ),
    )


def test_range_running_total_splits_skewed_key_and_shuffles_materialized_rows_once(
    spark, capsys
):
    rng = Random(2)
    keys = ["hot"] * 4 + [None] * 3 + [*"abc"]
    rows = [
        (rng.choice(keys), rng.randrange(40), rng.choice([None, -2, 5]))
        for _ in range(400)
    ]
    rows = table(spark, "key string, place int, value bigint", rows)
    sort_columns = [F.desc("place"), "value"]
    value = F.col("value")
    key_window = (
        Window.partitionBy("key")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    shuffle_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "12",
    }
    with override_settings(spark, shuffle_settings):
        sliced = slice_by_range(rows, ["key"], *sort_columns)
        assert (
            sliced.rows.groupBy("range_slice").count().agg(F.max("count")).first()[0]
            < 60
        )
        totals_df = sliced.running_total("total", value)
        assert_same_rows(
            totals_df,
            rows.withColumn("total", F.sum(F.zeroifnull(value)).over(key_window)),
        )
        totals_df.explain()
    # One shuffle moves the full rows; the other three move only per-slice sums.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 4


def test_exact_median(spark):
    groups = {
        "one": [4.0],
        "even": [1.0, 2.0, 2.0, 3.0, 9.0, 9.0],
        "many": [float(n * n % 17) for n in range(99)],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("nothing", None)]
    medians_df = exact_median(
        table(spark, "key string, value double", rows), ["key"], "value"
    )
    assert_same_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = Random(2).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((199, leaf) for leaf in range(100, 150)),
        (199, 100),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 150), 199)
    ]
    assert_same_rows(
        connected_components(table(spark, "a int, b int", edges)), expected
    )


def test_page_rank_with_dangling_nodes_rank_sink_and_isolated_node(spark):
    nodes = ["", "hub", "end", "ping", "pong", "alone"]
    edges = [("", "hub", 5), ("hub", "", 1), ("hub", "end", 3), ("hub", "ping", 1)]
    edges += [("ping", "pong", 2), ("pong", "ping", 7)]
    scores_df = page_rank(
        table(spark, "node string", [(node,) for node in nodes]),
        table(spark, "source string, target string, weight bigint", edges),
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        brute_force.page_rank(nodes, edges), abs=1e-9
    )


def test_frequent_itemsets(spark):
    rng = Random(4)
    baskets = [rng.sample(["", *"abcdefghi"], rng.randint(1, 7)) for _ in range(40)]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = table(spark, "basket int, item string", rows)
    assert_same_rows(
        find_frequent_itemsets(basket_items_df, 5, 3),
        [entry for entry in support_counts.items() if entry[1] >= 5],
    )


@pytest.mark.parametrize(("threshold", "min_size"), [(0.25, 1), (0.6, 1), (0.25, 3)])
def test_similar_sets_match_brute_force_with_small_block_size(
    spark, threshold, min_size
):
    rng = Random(5)
    item_sets = {
        n: {int(rng.paretovariate(0.4)) % 80 for _ in range(rng.choice((1, 4, 9, 30)))}
        for n in range(200)
    }
    item_sets |= {owner: {1, 2, 3} for owner in range(200, 300)}
    members_df = table(
        spark,
        "owner int, item int",
        [(owner, item) for owner, items in item_sets.items() for item in items],
    )
    pairs_df = find_similar_sets(
        members_df, threshold, partners=3, min_size=min_size, block_size=1
    )
    eligible_sets = {
        owner: items for owner, items in item_sets.items() if len(items) >= min_size
    }
    brute_force.assert_similar_pairs(
        collect_tuples(pairs_df), eligible_sets, threshold, 3
    )
