"""Item performance, cart abandonment, co-view and market basket reports."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.params import is_real_transaction_id
from clickweave.functions.times import utc_midnight
from clickweave.marts.sessions import viewed_items
from clickweave.operators.itemsets import find_frequent_itemsets
from clickweave.operators.joins import join_lookup
from clickweave.operators.ranking import top_k_per_group
from clickweave.operators.sequences import slice_by_range
from clickweave.storage.folders import materialize

# Maps each item report column to the event whose item entries it counts.
ITEM_EVENTS = {
    "impressions": "view_item_list",
    "views": "view_item",
    "cart_adds": "add_to_cart",
    "purchases": "purchase",
}


def build_item_report(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate impressions, views, cart additions and sales per item, and rank items within their catalog category."""
    units_sold = F.expr("if(event_name = 'purchase', coalesce(quantity, 1), 0)")
    activity = (
        staged.where(F.col("event_name").isin(*ITEM_EVENTS.values()))
        .select("event_name", F.inline("items"))
        .where("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(
            *(
                F.count_if(F.col("event_name") == event).alias(name)
                for name, event in ITEM_EVENTS.items()
            ),
            F.sum(units_sold).alias("units"),
            F.sum(units_sold * F.col("price")).alias("revenue"),
        )
    )
    catalog_items = catalog.selectExpr("item_id", "item_category", "true AS in_catalog")
    items = catalog_items.join(activity, "item_id", "full").fillna(0).fillna(False)
    # Guard against skew: ids missing from the catalog share the null category, which can be larger than the catalog.
    sliced = slice_by_range(
        items, ["item_category"], F.desc("units"), F.desc("views"), "item_id"
    )
    ranked = sliced.running_total("place", F.lit(1))
    return ranked.selectExpr(*items.columns, "int(place) AS category_rank")


def find_abandoned_items(
    staged: DataFrame, owners: DataFrame, catalog: DataFrame, since: date
) -> DataFrame:
    """Find items a customer added to the cart on or after ``since`` and did not later purchase on any device."""
    is_cart_add = F.col("event_name") == "add_to_cart"
    event_time = F.timestamp_micros("event_timestamp")
    # A purchase before ``since`` cannot follow a cart addition after it, so one time filter covers both event types.
    per_device = (
        staged.where(F.col("event_name").isin("add_to_cart", "purchase"))
        .where(F.col("event_timestamp") >= F.unix_micros(utc_midnight(since)))
        .select("*", F.posexplode("items.item_id").alias("place", "item_id"))
        .where(F.isnotnull("item_id") & (~is_cart_add | (F.col("place") == 0)))
        .groupBy("fpc_id", "item_id")
        .agg(
            F.count_if(is_cart_add).alias("additions"),
            F.max(F.when(is_cart_add, event_time)).alias("added_at"),
            F.max(F.when(~is_cart_add, event_time)).alias("bought_at"),
        )
    )
    abandoned = (
        join_lookup(per_device, owners, "fpc_id")
        .groupBy("customer_id", "item_id")
        .agg(
            F.sum("additions").alias("additions"),
            F.max("added_at").alias("last_added_at"),
            F.max("bought_at").alias("bought_at"),
        )
        .where("additions > 0 AND (bought_at IS NULL OR bought_at < last_added_at)")
    )
    return join_lookup(abandoned, catalog, "item_id", "left").select(
        "customer_id",
        "item_id",
        "additions",
        "last_added_at",
        "item_name",
        "list_price",
    )


def find_co_viewed_items(sessions: DataFrame, k: int = 10) -> DataFrame:
    """Find each item's top ``k`` co-viewed items by shared session count, with their cosine similarity.

    Sessions are capped at 100 interactions, so each viewed item produces fewer than 100 pairs and the cost is
    linear in the views. Identical item sets are collapsed into one weighted row, and only sums are shuffled.
    """
    item_sets = materialize(
        sessions.where("session_id IS NOT NULL")
        .groupBy(F.sort_array(viewed_items()).alias("items"))
        .count()
    )
    exploded = item_sets.selectExpr("*", "posexplode(items) AS (place, item_id)")
    session_counts = exploded.groupBy("item_id").agg(F.sum("count").alias("sessions"))
    pair_counts = (
        exploded.selectExpr(
            "item_id AS low",
            "explode(slice(items, place + 2, size(items))) AS high",
            "count",
        )
        .groupBy("low", "high")
        .agg(F.sum("count").alias("shared_sessions"))
        .selectExpr(
            "stack(2, low, high, high, low) AS (item_id, other_item_id)",
            "shared_sessions",
        )
    )
    top_pairs = top_k_per_group(
        pair_counts,
        ["item_id"],
        [F.desc("shared_sessions"), "other_item_id"],
        k,
        "rank",
    )
    with_counts = join_lookup(
        join_lookup(top_pairs, session_counts, "item_id"),
        session_counts.toDF("other_item_id", "others"),
        "other_item_id",
    )
    return with_counts.selectExpr(
        "item_id",
        "rank",
        "other_item_id",
        "shared_sessions",
        "shared_sessions / sqrt(double(sessions) * others) AS similarity",
    )


def find_co_purchased_items(
    staged: DataFrame,
    max_size: int = 4,
    min_baskets: int = 2,
    support_divisor: int = 2000,
) -> DataFrame:
    """Find itemsets in at least ``min_baskets`` baskets with support of at least ``1 / support_divisor``."""
    basket_items = materialize(
        staged.where(
            (F.col("event_name") == "purchase")
            & is_real_transaction_id("ecommerce.transaction_id")
        )
        .selectExpr(
            "ecommerce.transaction_id AS basket", "explode(items.item_id) AS item"
        )
        .where("item IS NOT NULL")
        .distinct()
    )
    num_baskets = basket_items.select("basket").distinct().count()
    itemsets = find_frequent_itemsets(
        basket_items,
        max(min_baskets, math.ceil(num_baskets / support_divisor)),
        max_size,
    )
    support = F.col("baskets") / num_baskets
    item_support = itemsets.where("size(items) = 1").select(
        F.col("items")[0].alias("item"), support.alias("alone")
    )
    return (
        join_lookup(
            itemsets.withColumn("item", F.explode("items")), item_support, "item"
        )
        .groupBy("items", "baskets")
        .agg((support / F.product("alone")).alias("lift"))
        .selectExpr(
            "array_join(items, '|') AS itemset",
            "size(items) AS size",
            "baskets",
            "lift",
        )
    )
