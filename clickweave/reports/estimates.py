"""Approximate aggregations using small mergeable sketches, where exact results would need a large shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.channels import CHANNELS
from clickweave.functions.times import utc_date, utc_month
from clickweave.storage.folders import materialize

# Sketches of 2**14 entries have a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters per month, the error in a page's view count is below 0.03% of the monthly total.
MAX_TRACKED_PAGES = 10_000

ALL_CHANNELS = "(all)"


def build_daily_user_sketches(sessions: DataFrame) -> DataFrame:
    """Count sessions and build a HyperLogLog sketch of devices per ``date`` and ``channel``."""
    return sessions.groupBy(utc_date("session_start_at").alias("date"), _channel()).agg(
        F.count("*").alias("sessions"),
        F.hll_sketch_agg(_device_hash(), SKETCH_BITS).alias("devices"),
    )


def estimate_users_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into sessions and estimated users by day, week and month, per channel and overall."""
    periods = "stack(3, 'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'))"
    return (
        sketches.selectExpr("*", f"{periods} AS (grain, period_start)")
        .withColumn("channel", F.explode(F.array("channel", F.lit(ALL_CHANNELS))))
        .groupBy("grain", "period_start", "channel")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("users"),
        )
    )


def estimate_engagement_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of engagement time in seconds, per channel and device type."""
    seconds = F.col("session_engagement_time")
    estimates = F.percentile_approx(
        seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sessions.where(seconds.isNotNull())
        .groupBy(_channel(), "device")
        .agg(
            F.count("*").alias("sessions"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max(seconds).alias("max_seconds"),
        )
    )


def estimate_frequent_pages(views: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find pages with at least ``min_share`` of each month's views, using a frequent-items sketch.

    The threshold is set 10% below ``min_share`` so that estimation error does not drop qualifying pages.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1.2 / threshold)
    num_counters = max(MAX_TRACKED_PAGES, math.ceil(50 / min_share))
    return (
        views.groupBy(utc_month("viewed_at").alias("month"))
        .agg(
            F.expr(f"approx_top_k(page, {top_k}, {num_counters}) AS top"),
            F.count("*").alias("month_views"),
        )
        .selectExpr("month", "inline(top) AS (page, views)", "month_views")
        .where(F.col("views") >= F.col("month_views") * threshold)
    )


def estimate_audience_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate device counts and their overlap for each pair of channels, using one theta sketch per channel."""
    audiences = materialize(
        sessions.where("fpc_id IS NOT NULL")
        .groupBy(_channel())
        .agg(F.theta_sketch_agg(_device_hash(), SKETCH_BITS).alias("devices"))
        .withColumn("users", F.theta_sketch_estimate("devices"))
    )
    left, right = (
        audiences.toDF(*(f"{name}_{suffix}" for name in audiences.columns))
        for suffix in "ab"
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("devices_a", "devices_b"))
    return (
        left.withColumn("channel_b", F.explode(F.lit(list(CHANNELS))))
        .where("channel_a < channel_b")
        .join(right, "channel_b")
        .select(
            "channel_a",
            "channel_b",
            "users_a",
            "users_b",
            F.least(overlap, "users_a", "users_b").alias("users_both"),
        )
    )


def _channel() -> Column:
    return F.col("session_channel_grouping").alias("channel")


def _device_hash() -> Column:
    """Hash non-null device ids, because sketches ignore empty strings but an empty id still counts as a device."""
    return F.when(F.isnotnull("fpc_id"), F.xxhash64("fpc_id"))
