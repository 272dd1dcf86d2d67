"""Additional channel reports: subtotals, intraday performance and the purchase funnel."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.channels import channel_grouping
from clickweave.functions.times import HOUR, shard_suffix, utc_date, utc_month
from clickweave.marts import sessions
from clickweave.marts.channels import channel_performance
from clickweave.marts.staging import stage_events, get_visitor_events
from clickweave.operators.joins import join_lookup
from clickweave.storage.folders import materialize

# Shards are dated in the site's local time, which is ahead of UTC by this offset.
SITE_UTC_OFFSET = HOUR


def compute_subtotals(facts: DataFrame) -> DataFrame:
    """Compute exact users, sessions and conversion rate for all eight grouping sets of month, channel and device type."""
    dimensions = (
        utc_month("session_start_at").alias("month"),
        F.col("session_channel_grouping").alias("channel"),
    )
    # Pre-aggregate sessions per device, because the cube expands each input row into eight.
    per_user = facts.groupBy(*dimensions, "device", "fpc_id").agg(
        F.count("*").alias("sessions"),
        F.expr("count_if(session_engaged = 1) AS sessions_engaged"),
        F.sum("transactions").alias("transactions"),
        F.expr("zeroifnull(sum(transaction_value)) AS revenue"),
        F.expr("count_if(transactions > 0) AS converting"),
    )
    cube = per_user.cube("month", "channel", "device").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count_distinct("fpc_id").alias("users"),
        *(
            F.sum(name).alias(name)
            for name in ("sessions", "sessions_engaged", "transactions", "revenue")
        ),
        (F.sum("converting") / F.sum("sessions")).alias("conversion_rate"),
    )
    return cube.select("level", *(name for name in cube.columns if name != "level"))


def compute_performance_with_live(
    events: DataFrame,
    live_events: DataFrame,
    start_date: date,
    today: date,
    site_offset: int = SITE_UTC_OFFSET,
) -> DataFrame:
    """Compute daily channel performance, using the live feed for dates whose shards have not arrived yet.

    A session can have events from both sources. Rows that depend on a live event are flagged ``provisional``.
    """
    site_date = F.date_format(
        utc_date(F.timestamp_micros(F.col("event_timestamp") + site_offset)), "yyyyMMdd"
    )
    pending_events = live_events.where(
        site_date > _find_latest_staged_shard(events, start_date, today)
    )
    staged = stage_events(events, start_date, today).unionByName(
        get_visitor_events(pending_events.drop("arrived_at").distinct()),
        allowMissingColumns=True,
    )
    summaries = sessions.summarize_sessions(
        staged, (), least={"delivered": F.isnotnull("table_suffix")}
    )
    facts = sessions.add_channel_grouping(sessions.add_derived_columns(summaries))
    return channel_performance(
        facts, F.bool_or(~F.col("delivered")).alias("provisional")
    )


def build_purchase_funnel(staged: DataFrame) -> DataFrame:
    """Count sessions per channel and device type that reach item view, add to cart, checkout and purchase in order.

    The first view and the last purchase bound a session's funnel. The intermediate steps then reduce to min
    and max aggregates, which avoids sorting or collecting each session's events.
    """
    is_middle_step = F.col("event_name").isin("add_to_cart", "begin_checkout")
    step_keys = [
        F.when(is_middle_step, F.col(name)).alias(name)
        for name in ("event_name", "event_timestamp")
    ]
    steps = materialize(
        staged.where("session_id IS NOT NULL")
        .groupBy("session_id", *step_keys)
        .agg(
            F.min(sessions.channel_candidate()).alias("hit"),
            F.max("device.category").alias("device"),
            F.expr(
                "min(if(event_name = 'view_item', event_timestamp, NULL)) AS viewed"
            ),
            F.expr(
                "max(if(event_name = 'purchase', event_timestamp, NULL)) AS purchased"
            ),
        )
    )
    bounds = steps.groupBy("session_id").agg(
        F.min("viewed").alias("opened"), F.max("purchased").alias("closed")
    )
    is_checkout = "event_name = 'begin_checkout'"
    session_funnels = (
        join_lookup(
            steps.withColumnRenamed("event_timestamp", "time"), bounds, "session_id"
        )
        .groupBy("session_id", "opened")
        .agg(
            F.min("hit").alias("hit"),
            F.max("device").alias("device"),
            F.expr(
                "min(time) FILTER (WHERE event_name = 'add_to_cart' AND time >= opened) AS carted_at"
            ),
            F.expr(f"max(time) FILTER (WHERE {is_checkout}) AS last_checkout"),
            F.expr(
                f"max(time) FILTER (WHERE {is_checkout} AND time <= closed) AS last_paid_checkout"
            ),
        )
    )
    channel = channel_grouping("hit.source", "hit.medium", "hit.campaign").alias(
        "channel"
    )
    return session_funnels.groupBy(channel, "device").agg(
        F.count("*").alias("sessions"),
        F.count("opened").alias("viewed"),
        F.count("carted_at").alias("carted"),
        F.expr("count_if(last_checkout >= carted_at) AS checked_out"),
        F.expr("count_if(last_paid_checkout >= carted_at) AS purchased"),
    )


def _find_latest_staged_shard(events: DataFrame, start_date: date, today: date) -> str:
    """Return the latest shard suffix with a staged event, or ''. Checks newest first to avoid a full scan."""
    suffixes = (
        events.where(F.col("table_suffix") <= shard_suffix(today))
        .select("table_suffix")
        .distinct()
    )
    for (suffix,) in sorted(suffixes.collect(), reverse=True):
        if not stage_events(
            events.where(F.col("table_suffix") == suffix), start_date, today
        ).isEmpty():
            return suffix
    return ""
