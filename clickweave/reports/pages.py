"""Landing page, page flow and site search reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.params import page_url, param_string
from clickweave.marts import sessions
from clickweave.operators.graphs import page_rank
from clickweave.operators.joins import join_null_safe, join_lookup
from clickweave.operators.sequences import add_window_columns, order_by_time
from clickweave.storage.folders import materialize


def get_page_views(staged: DataFrame) -> DataFrame:
    """Return ``session_id``, ``viewed_at`` and ``page`` for page views with a non-null URL."""
    return staged.where(_is_page_view()).select(
        "session_id",
        F.timestamp_micros("event_timestamp").alias("viewed_at"),
        page_url().alias("page"),
    )


def summarize_landing_pages(staged: DataFrame) -> DataFrame:
    """Aggregate sessions, bounces and conversions per landing page and channel, reusing the session aggregation pass."""
    page_view = F.when(
        _is_page_view(), F.struct("event_timestamp", page_url().alias("page"))
    )
    summaries = sessions.summarize_sessions(
        staged.where("session_id IS NOT NULL"), (), least={"landing": page_view}
    )
    return (
        sessions.add_channel_grouping(sessions.add_derived_columns(summaries))
        .groupBy(
            F.col("landing.page").alias("landing_page"),
            F.col("session_channel_grouping").alias("channel"),
        )
        .agg(
            F.count("*").alias("sessions"),
            F.expr("count_if(session_engaged = 0) AS bounces"),
            F.expr("count_if(transactions > 0) AS converting_sessions"),
            F.expr("zeroifnull(sum(transaction_value)) AS revenue"),
        )
    )


def count_page_transitions(staged: DataFrame) -> DataFrame:
    """Count page transitions within sessions. Entries have a null ``from_page`` and exits a null ``to_page``."""
    views = get_page_views(staged).where("session_id IS NOT NULL").distinct()
    with_adjacent_pages = add_window_columns(
        views,
        order_by_time(["session_id"], "viewed_at", "page"),
        previous={"page_before": F.col("page")},
        following={"page_after": F.col("page")},
    )
    transitions = with_adjacent_pages.selectExpr(
        "session_id",
        "stack(2, page_before, page, true, page, NULL, page_after IS NULL) AS (from_page, to_page, made)",
    )
    return (
        transitions.where("made")
        .groupBy("from_page", "to_page")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )


def add_transition_shares(transitions: DataFrame) -> DataFrame:
    """Add each transition's ``share`` of its source page's total to the output of ``count_page_transitions``."""
    transitions = materialize(transitions)
    outbound_totals = transitions.groupBy("from_page").agg(
        F.sum("moves").alias("leaving")
    )
    with_totals = join_null_safe(transitions, outbound_totals, ["from_page"], "inner")
    return with_totals.selectExpr(*transitions.columns, "moves / leaving AS share")


def rank_pages(transitions: DataFrame) -> DataFrame:
    """Compute each page's PageRank and inbound and outbound transition counts from ``count_page_transitions``."""
    transitions = materialize(
        transitions.selectExpr(
            "from_page", "to_page", "if(from_page <> to_page, moves, 0) AS weight"
        )
    )
    traffic = materialize(
        transitions.selectExpr(
            "stack(2, to_page, weight, 0L, from_page, 0L, weight) AS (node, arriving, leaving)"
        )
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("arriving").alias("moves_in"), F.sum("leaving").alias("moves_out"))
    )
    scores = page_rank(
        traffic.select("node"),
        transitions.where("weight > 0").toDF("source", "target", "weight"),
    )
    return scores.join(traffic, "node").withColumnRenamed("node", "page")


def summarize_search_terms(staged: DataFrame) -> DataFrame:
    """Count searches and sessions per site search term, and the sessions with a subsequent item view or purchase."""
    term = F.nullif(F.lower(F.trim(param_string("search_term"))), F.lit(""))
    activity = materialize(
        staged.withColumn("search_term", term)
        .where(
            "session_id IS NOT NULL AND (search_term IS NOT NULL OR event_name IN ('view_item', 'purchase'))"
        )
        .groupBy("session_id", "search_term")
        .agg(
            F.count("*").alias("searches"),
            F.min("event_timestamp").alias("searched"),
            F.expr(
                "max(event_timestamp) FILTER (WHERE event_name = 'view_item') AS viewed"
            ),
            F.expr(
                "max(event_timestamp) FILTER (WHERE event_name = 'purchase') AS bought"
            ),
        )
    )
    outcomes = activity.groupBy("session_id").agg(
        F.max("viewed").alias("last_view"), F.max("bought").alias("last_buy")
    )
    return (
        join_lookup(activity.where("search_term IS NOT NULL"), outcomes, "session_id")
        .groupBy("search_term")
        .agg(
            F.sum("searches").alias("searches"),
            F.count("*").alias("sessions"),
            F.expr("count_if(last_view >= searched) AS viewing_sessions"),
            F.expr("count_if(last_buy >= searched) AS converting_sessions"),
        )
    )


def _is_page_view() -> Column:
    return (F.col("event_name") == "page_view") & page_url().isNotNull()
