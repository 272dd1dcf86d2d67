"""Frequent itemset mining up to a maximum size, extending frequent prefixes one item at a time.

Uses pattern growth over projected baskets (Han, Pei and Yin, 2000) with a limit on itemset size. MLlib's
FP-growth has no such limit, so two identical baskets of 40 items would make it enumerate 2**40 itemsets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.joins import join_lookup
from clickweave.storage.folders import materialize


def find_frequent_itemsets(
    basket_items_df: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return itemsets (``items``, a sorted array) found in at least ``min_baskets`` baskets, with support counts.

    ``basket_items_df`` has one row per ``basket`` and ``item``, and is scanned twice. Only frequent items are
    collected per basket, and there are at most (input row count) / ``min_baskets`` of those in total.
    """
    is_frequent = F.col("baskets") >= min_baskets
    frequent_items_df = materialize(
        basket_items_df.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .where(is_frequent)
    )
    itemset_dfs = [frequent_items_df.selectExpr("array(item) AS items", "baskets")]
    # Each row represents ``weight`` baskets containing ``prefix``. Adding any ``tail`` item gives a frequent itemset.
    projected_df = (
        basket_items_df.join(frequent_items_df, "item", "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("tail"))
        .selectExpr("slice(tail, 1, 0) AS prefix", "tail", "1L AS weight")
    )
    for _ in range(1, max_size):
        # The shuffle merges identical projections and distributes those of a large basket across tasks.
        expanded_df = materialize(
            projected_df.selectExpr("*", "posexplode(tail) AS (place, item)")
            .where("place + 1 < size(tail)")
            .groupBy(
                F.expr("prefix || array(item) AS prefix"),
                F.expr("slice(tail, place + 2, size(tail)) AS rest"),
            )
            .agg(F.sum("weight").alias("weight"))
        )
        extensions_df = materialize(
            expanded_df.selectExpr("prefix", "explode(rest) AS item", "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("baskets"))
            .where(is_frequent)
        )
        itemset_dfs.append(extensions_df.selectExpr("prefix || array(item)", "baskets"))
        allowed_items_df = extensions_df.groupBy("prefix").agg(
            F.collect_list("item").alias("allowed")
        )
        projected_df = join_lookup(expanded_df, allowed_items_df, "prefix").selectExpr(
            "prefix", "sort_array(array_intersect(rest, allowed)) AS tail", "weight"
        )
    return reduce(DataFrame.union, itemset_dfs)
