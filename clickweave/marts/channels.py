"""Daily performance by source, medium and channel."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.channels import channel_grouping
from clickweave.functions.params import param_string
from clickweave.functions.times import explode_date_range, utc_date
from clickweave.storage.folders import materialize

# Engagement time thresholds. A session counts as engaged at each threshold that it strictly exceeds.
ENGAGEMENT_SECONDS = (10, 30)


def channel_performance(sessions: DataFrame, *extra_measures: Column) -> DataFrame:
    """Build the ``fct_channel_performance`` table, grouped by UTC session start date.

    ``users`` is an exact distinct count. Spark distributes it by device id, so a dominant channel does not cause skew.
    """
    session_date = utc_date("session_start_at").alias("date")
    engaged_counts = (
        F.count_if(F.col("session_engagement_time") > seconds).alias(
            f"sessions_engaged_{seconds}s"
        )
        for seconds in ENGAGEMENT_SECONDS
    )
    return sessions.groupBy(
        session_date, "session_source", "session_medium", "session_channel_grouping"
    ).agg(
        F.count_distinct("fpc_id").alias("users"),
        F.count("*").alias("sessions"),
        *engaged_counts,
        F.sum("newsletter_subscription").alias("newsletter_subscriptions"),
        F.sum("transactions").alias("transactions"),
        F.sum("transaction_value").alias("total_transaction_value"),
        *extra_measures,
    )


def tag_channels(staged_events: DataFrame) -> DataFrame:
    """Return each distinct (source, medium, campaign) with its channel and event count, to audit campaign tagging."""
    tags = ("source", "medium", "campaign")
    tag_counts = staged_events.groupBy(
        *(F.lower(param_string(tag)).alias(tag) for tag in tags)
    ).count()
    return tag_counts.select(
        *tags, channel_grouping(*tags).alias("channel"), F.col("count").alias("events")
    )


def count_daily_sessions(
    sessions: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Count sessions per ``channel`` and ``date`` from ``start_date`` through ``end_date``, zero-filling missing days.

    ``first_date`` is the date of the channel's first session ever. If ``start_date`` is ``None``, the range starts at
    the earliest session across all channels.
    """
    channel = F.col("session_channel_grouping").alias("channel")
    counts = sessions.groupBy(
        channel, utc_date("session_start_at").alias("date")
    ).count()
    if start_date is None:
        counts = materialize(counts)
        start_date = counts.agg(F.min("date")).first()[0] or end_date
    counts_by_channel = counts.groupBy("channel").agg(
        F.expr("map_from_entries(collect_list((date, count))) AS counts"),
        F.min("date").alias("first_date"),
    )
    date_spine = counts_by_channel.withColumn(
        "date", explode_date_range(start_date, end_date)
    )
    return date_spine.selectExpr(
        "channel", "date", "zeroifnull(counts[date]) AS sessions", "first_date"
    )
