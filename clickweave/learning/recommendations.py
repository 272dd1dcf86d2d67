"""Item recommendations based on each customer's category affinity and each item's popularity within its category.

A customer's next item is modelled as a draw from one item pool (the ``shelf`` column): either a category, weighted by
the number of items they viewed in it, or the whole catalog. Within a pool, items are weighted by viewer count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.marts.sessions import INTERACTIONS
from clickweave.operators.joins import join_lookup
from clickweave.operators.ranking import top_k_per_group
from clickweave.operators.sequences import slice_by_range
from clickweave.storage.folders import materialize

RECOMMENDATIONS = 10

# Weight of global popularity in a customer's preferences, as a pseudo-count of viewed items.
GLOBAL_POPULARITY_WEIGHT = 3.0


def item_history(sessions: DataFrame) -> DataFrame:
    """Return one row per customer and viewed item, with one of the categories it was viewed under."""
    return (
        sessions.select("customer_id", F.inline(INTERACTIONS))
        .where("event_name = 'view_item' AND item_id IS NOT NULL")
        .groupBy("customer_id", "item_id")
        .agg(F.max("item_category").alias("item_category"))
    )


def recommend(
    history: DataFrame,
    k: int = RECOMMENDATIONS,
    global_weight: float = GLOBAL_POPULARITY_WEIGHT,
) -> DataFrame:
    """Return each customer's top ``k`` items not in their ``item_history``, scored by next-view probability.

    Customers are never scored against the whole catalog. If a customer has viewed n items in a pool, its top
    ``k`` unseen items are among its top n + ``k``, so scoring only those candidates gives the exact result.
    """
    history = materialize(history)
    popularity = materialize(_rank_item_popularity(history))
    views = (
        join_lookup(history, popularity, "item_id")
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("seen"))
    )
    totals = history.groupBy("customer_id").agg(
        (F.count("*") + global_weight).alias("all_weight")
    )
    ranks = join_lookup(views, totals, "customer_id").withColumn(
        "place", F.expr(f"explode(sequence(1, seen + {k}))")
    )
    score_expr = f"(if(shelf = '', 0, seen * shelf_share) + {global_weight}D * shop_share) / all_weight"
    candidates = (
        join_lookup(ranks, popularity, ["shelf", "place"])
        .groupBy("customer_id", "item_id")
        .agg(F.expr(f"max({score_expr}) AS score"))
        .join(history, ["customer_id", "item_id"], "left_anti")
    )
    top_items = top_k_per_group(
        candidates, ["customer_id"], [F.desc("score"), "item_id"], k, "rank"
    )
    return top_items.select("customer_id", "rank", "item_id", "score")


def _rank_item_popularity(history: DataFrame) -> DataFrame:
    """Return each item's rank (``place``) and viewer share, globally (``shelf = ''``) and in its modal category."""
    items = (
        history.groupBy("item_id", "item_category")
        .count()
        .groupBy("item_id")
        .agg(
            F.sum("count").alias("viewers"),
            F.expr(
                "max_by(item_category, (item_category IS NOT NULL, count, item_category)) AS category"
            ),
        )
        .selectExpr(
            "item_id",
            "viewers",
            "explode(array_compact(array('', ':' || category))) AS shelf",
        )
    )
    sliced = slice_by_range(items, ["shelf"], F.desc("viewers"), "item_id")
    totals = sliced.rows.groupBy("shelf").agg(F.sum("viewers").alias("shelf_viewers"))
    return join_lookup(sliced.running_total("place", F.lit(1)), totals, "shelf").select(
        "shelf",
        "place",
        "item_id",
        F.expr("viewers / shelf_viewers AS shelf_share"),
        (F.col("viewers") / history.agg(F.count("*")).scalar()).alias("shop_share"),
    )
