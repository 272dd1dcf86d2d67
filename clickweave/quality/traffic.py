"""Traffic quality checks: gap-based sessionization, bot detection, order reconciliation and anomaly detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.money import to_cents
from clickweave.functions.params import is_real_transaction_id
from clickweave.functions.times import MINUTE, ONE_DAY, period_start
from clickweave.marts.channels import count_daily_sessions
from clickweave.marts.identity import MAX_CUSTOMERS_PER_DEVICE
from clickweave.operators.joins import join_lookup
from clickweave.operators.sequences import SLICE_DURATION
from clickweave.storage.folders import materialize

# A visit ends when inactivity strictly exceeds this timeout.
INACTIVITY_TIMEOUT = 30 * MINUTE

# Maximum plausible page views by a human within one burst window.
MAX_HUMAN_VIEWS = 30
BURST_WINDOW = MINUTE

# A day is anomalous if it is more than ANOMALY_DEVIATIONS standard deviations from the trailing baseline mean.
BASELINE_DAYS = 28
ANOMALY_DEVIATIONS = 3


def sessionize_by_gap(staged: DataFrame, gap: int = INACTIVITY_TIMEOUT) -> DataFrame:
    """Group each device's events into visits, splitting after more than ``gap`` microseconds of inactivity.

    Events are pre-aggregated into time buckets of length ``gap``, since a split cannot fall within one. The
    window then processes at most one row per bucket, regardless of the device's event volume.
    """
    time_bucket = period_start(F.col("event_timestamp"), gap).alias("slot")
    activity = materialize(
        staged.where("fpc_id IS NOT NULL")
        .groupBy("fpc_id", time_bucket, "session_id")
        .agg(
            F.min("event_timestamp").alias("started"),
            F.max("event_timestamp").alias("ended"),
            F.count("*").alias("events"),
            F.expr("count_if(event_name = 'purchase') AS purchases"),
        )
    )
    time_bounds = (F.min("started").alias("started"), F.max("ended").alias("ended"))
    device_window = Window.partitionBy("fpc_id").orderBy("slot")
    idle_time = F.col("started") - F.lag("ended").over(device_window)
    visit_numbers = (
        activity.groupBy("fpc_id", "slot")
        .agg(*time_bounds)
        .withColumn("after_gap", idle_time > gap)
        .select(
            "fpc_id",
            "slot",
            (F.count_if("after_gap").over(device_window) + 1).alias("visit_number"),
        )
    )
    return (
        join_lookup(activity, visit_numbers, ["fpc_id", "slot"])
        .groupBy("fpc_id", "visit_number")
        .agg(
            F.timestamp_micros(F.min("started")).alias("started_at"),
            F.timestamp_micros(F.max("ended")).alias("ended_at"),
            F.sum("events").alias("events"),
            F.count_distinct("session_id").alias("logged_sessions"),
            F.sum("purchases").alias("purchases"),
        )
    )


def find_suspicious_devices(
    staged: DataFrame,
    max_views: int = MAX_HUMAN_VIEWS,
    max_customers: int = MAX_CUSTOMERS_PER_DEVICE,
) -> DataFrame:
    """Return devices with a bot-like page view rate or more than ``max_customers`` signed-in customers."""
    viewed_at = F.expr(
        "if(event_name = 'page_view', event_timestamp, NULL) AS viewed_at"
    )
    activity = materialize(
        staged.where("fpc_id IS NOT NULL")
        .groupBy("fpc_id", "user_id", viewed_at)
        .count()
    )
    devices = activity.groupBy("fpc_id").agg(
        F.sum("count").alias("events"), F.count_distinct("user_id").alias("customers")
    )
    return (
        devices.join(
            _peak_views(activity.where("viewed_at IS NOT NULL")), "fpc_id", "left"
        )
        .fillna(0, ["peak_views"])
        .withColumns(
            {
                "is_fast": F.col("peak_views") > max_views,
                "is_shared": F.col("customers") > max_customers,
                "event_share": F.col("events") / activity.agg(F.sum("count")).scalar(),
            }
        )
        .where("is_fast OR is_shared")
    )


def reconcile_transactions(staged: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile tracked purchases with current back-office orders, one row per transaction id in either source."""
    tracked_totals = (
        staged.where("event_name = 'purchase'")
        .select("ecommerce.*")
        .where(is_real_transaction_id("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("tracked_events"),
            to_cents(F.max("purchase_revenue")).alias("tracked_cents"),
        )
    )
    order_totals = (
        orders.where(is_real_transaction_id("transaction_id"))
        .groupBy("transaction_id")
        .agg(F.count("*").alias("orders"), F.sum("amount_cents").alias("order_cents"))
    )
    status = (
        F.when(F.col("tracked_events") == 0, "untracked")
        .when(F.col("orders") == 0, "no_order")
        .when(F.col("tracked_cents") == F.col("order_cents"), "match")
        .otherwise("mismatch")
    )
    joined = tracked_totals.join(order_totals, "transaction_id", "full").fillna(
        0, ["tracked_events", "orders"]
    )
    return joined.withColumn("status", status)


def flag_daily_anomalies(
    sessions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Flag daily session counts per channel against a trailing baseline. The date range is inclusive."""
    n = BASELINE_DAYS
    baseline_window = Window.partitionBy("channel").orderBy("date").rowsBetween(-n, -1)
    count = F.col("sessions").cast("decimal(14,0)")
    total = F.sum(count).over(baseline_window).cast("decimal(16,0)")
    # Use integer arithmetic so rounding errors cannot flag a day that is exactly on the threshold.
    scaled_deviation = count * n - total
    scaled_variance = F.sum(count * count).over(baseline_window) * n - total * total
    is_anomaly = scaled_deviation * scaled_deviation * (n - 1) > scaled_variance * (
        n * ANOMALY_DEVIATIONS**2
    )
    return (
        count_daily_sessions(sessions, start_date - n * ONE_DAY, end_date)
        .drop("first_date")
        .withColumns(
            {
                "baseline_mean": total.cast("double") / n,
                "baseline_sd": F.sqrt(scaled_variance.cast("double") / (n * (n - 1))),
                "flag": F.when(~is_anomaly, "normal")
                .when(scaled_deviation > 0, "high")
                .otherwise("low"),
            }
        )
        .where(F.col("date") >= start_date)
    )


def _peak_views(views: DataFrame) -> DataFrame:
    """Return each device's maximum view count within any sliding ``BURST_WINDOW``.

    Uses a sweep line: each view increments a running count and decrements it one window later. The sweep is
    partitioned by device and time slice; views still active at a boundary are carried into the next slice.
    """
    start_time = F.col("viewed_at")
    end_time = F.col("viewed_at") + BURST_WINDOW
    first_slice = period_start(start_time, SLICE_DURATION)
    last_slice = period_start(end_time, SLICE_DURATION)

    def build_delta(time_slice: Column, time: Column, delta: Column) -> Column:
        return F.struct(
            time_slice.alias("slice"), time.alias("time"), delta.alias("change")
        )

    count = F.col("count")
    deltas = F.array(
        build_delta(first_slice, start_time, count),
        build_delta(last_slice, end_time, -count),
        build_delta(last_slice, last_slice, F.when(first_slice != last_slice, count)),
    )
    # The default frame includes all deltas with the same timestamp, so a view never overlaps one that expires then.
    active_views = F.sum("change").over(
        Window.partitionBy("fpc_id", "slice").orderBy("time")
    )
    return (
        views.select("fpc_id", F.inline(deltas))
        .where("change IS NOT NULL")
        .withColumn("in_force", active_views)
        .groupBy("fpc_id")
        .agg(F.max("in_force").alias("peak_views"))
    )
