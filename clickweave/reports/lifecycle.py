"""Customer acquisition, retention and revenue reports. The input is ``identity.attribute_sessions``."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.money import to_cents
from clickweave.functions.times import (
    DAY,
    HOUR,
    explode_date_range,
    micros_between,
    utc_midnight,
    utc_date,
    utc_month,
)
from clickweave.marts.customers import RECENCY_BUCKETS
from clickweave.marts.identity import SESSION_ORDER
from clickweave.operators.joins import join_lookup
from clickweave.operators.quantiles import exact_median, rank_values
from clickweave.storage.folders import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 28)

# Observation window after a customer's first session or first subscription.
FOLLOW_UP_WINDOW = 30 * DAY

NUM_RFM_BUCKETS = 5


def count_active_users(
    attributed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute exact daily counts of active and new devices and customers.

    The input must include sessions on unowned devices. Each active day counts only until the user's next one,
    so a user contributes at most once per date. This turns a sliding-window distinct count into a sum.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    active_days = (
        attributed.select(
            utc_date("session_start_at").alias("day"), "fpc_id", "customer_id"
        )
        .selectExpr(
            "day",
            "stack(2, 'device', fpc_id, 'customer', customer_id) AS (level, user_id)",
        )
        .where("user_id IS NOT NULL")
        .distinct()
    )
    user_window = Window.partitionBy("level", "user_id").orderBy("day")
    days_covered = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_window_days)
    )
    counts = (
        active_days.withColumns(
            {
                "stands_for": days_covered,
                "is_first": F.row_number().over(user_window) == 1,
            }
        )
        .groupBy("level", "day", "stands_for", "is_first")
        .count()
        .selectExpr("*", "explode(sequence(0, stands_for - 1)) AS age")
        .groupBy("level", F.date_add("day", "age").alias("date"))
        .agg(
            *(
                F.expr(f"sum(if(age < {days}, count, 0)) AS active_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ),
            F.expr("sum(if(is_first AND age = 0, count, 0)) AS new_users"),
        )
    )
    levels = attributed.sparkSession.sql(
        "VALUES ('device'), ('customer') AS levels(level)"
    )
    return (
        levels.select("level", explode_date_range(start_date, end_date).alias("date"))
        .join(counts, ["level", "date"], "left")
        .fillna(0)
    )


def build_weekly_cohorts(attributed: DataFrame) -> DataFrame:
    """Compute weekly retention and cumulative revenue per customer for each weekly acquisition cohort."""
    customer_weeks = attributed.groupBy(
        "customer_id", F.trunc(utc_date("session_start_at"), "week").alias("week")
    ).agg(
        F.expr("any(transactions > 0) AS bought"),
        F.sum("transaction_value").alias("revenue"),
    )
    # Both windows have at most one row per calendar week in each partition.
    cohort_activity = materialize(
        customer_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if("bought").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    week_spine = (
        cohort_activity.where("week = cohort_week")
        .withColumn("last_week", cohort_activity.agg(F.max("week")).scalar())
        .selectExpr(
            "cohort_week",
            "active_customers AS cohort_size",
            "posexplode(sequence(cohort_week, last_week, INTERVAL 7 DAYS)) AS (week_number, week)",
        )
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_week").orderBy("week_number")
    )
    return (
        week_spine.join(cohort_activity, ["cohort_week", "week"], "left")
        .fillna(0)
        .select(
            "cohort_week",
            "week_number",
            "cohort_size",
            "active_customers",
            "buyers",
            F.expr("active_customers / cohort_size AS retention"),
            (cumulative_revenue / F.col("cohort_size")).alias("revenue_per_customer"),
        )
    )


def compute_acquisition_value(
    attributed: DataFrame, acquired_before: date, follow_up: int = FOLLOW_UP_WINDOW
) -> DataFrame:
    """Compute buyers, revenue and median time to first purchase within ``follow_up``, per acquisition channel."""
    customers = materialize(
        _align_to_first_qualifying_session(
            attributed, F.col("session_start_at") < utc_midnight(acquired_before)
        )
        .where(F.col("elapsed") < follow_up)
        .groupBy("customer_id", "channel")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.expr("zeroifnull(sum(transaction_value)) AS revenue"),
            (F.expr("min(elapsed) FILTER (WHERE transactions > 0)") / HOUR).alias(
                "hours_to_buy"
            ),
        )
    )
    totals = customers.groupBy("channel").agg(
        F.count("*").alias("customers"),
        F.expr("count_if(transactions >= 1) AS buyers"),
        F.expr("count_if(transactions >= 2) AS repeat_buyers"),
        F.sum("revenue").alias("revenue"),
        F.avg("revenue").alias("revenue_per_customer"),
    )
    medians = exact_median(customers, ["channel"], "hours_to_buy").withColumnRenamed(
        "median", "median_hours_to_buy"
    )
    return totals.join(medians, "channel", "left")


def compute_subscriber_outcomes(
    attributed: DataFrame, follow_up: int = FOLLOW_UP_WINDOW
) -> DataFrame:
    """Count newsletter subscribers who return or buy within ``follow_up``, by first subscription month and channel."""
    in_follow_up = F.col("is_later") & (F.col("elapsed") <= follow_up)
    has_purchase = F.col("transactions") > 0
    outcomes = {
        "prior_buyers": ~F.col("is_later") & has_purchase,
        "returned": in_follow_up,
        "later_buyers": in_follow_up & has_purchase,
    }
    subscribers = (
        _align_to_first_qualifying_session(
            attributed, F.col("newsletter_subscription") >= 1
        )
        .groupBy("customer_id", utc_month("first_at").alias("month"), "channel")
        .agg(
            *(F.bool_or(outcome).alias(name) for name, outcome in outcomes.items()),
            F.sum(F.when(in_follow_up, F.col("transaction_value"))).alias("revenue"),
        )
    )
    return subscribers.groupBy("month", "channel").agg(
        F.count("*").alias("subscribers"),
        *(F.count_if(name).alias(name) for name in outcomes),
        F.expr("zeroifnull(sum(revenue)) AS later_revenue"),
    )


def compute_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, by the exact share of lower-ranked buyers.

    Scoring needs only the lower bound of each bucket. There are at most five per measure, so they are sent to
    every task as one small scalar subquery result, which avoids sorting the buyers.
    """
    buyers = materialize(
        profiles.where("total_transactions > 0").select(
            "customer_id",
            F.col("days_since_last_transaction").alias("recency_days"),
            F.col("total_transactions").alias("frequency"),
            to_cents("total_transaction_value").alias("monetary_cents"),
        )
    )
    rank_exprs = {
        "r_score": "-recency_days",
        "f_score": "frequency",
        "m_score": "monetary_cents",
    }
    values = buyers.selectExpr(
        *(f"{expr} AS {name}" for name, expr in rank_exprs.items())
    )
    thresholds = (
        rank_values(
            values.unpivot([], list(rank_exprs), "measure", "merit"),
            ["measure"],
            "merit",
        )
        .groupBy(
            "measure", F.expr(f"int(1 + {NUM_RFM_BUCKETS} * below div total) AS score")
        )
        .agg(F.min("merit").alias("merit"))
        .agg(F.collect_list(F.struct("measure", "score", "merit")))
    )
    score_exprs = (
        f"array_max(filter(thresholds, t -> t.measure = '{name}' AND t.merit <= {expr}).score) AS {name}"
        for name, expr in rank_exprs.items()
    )
    scored = buyers.withColumn("thresholds", thresholds.scalar()).selectExpr(
        *buyers.columns, *score_exprs
    )
    return scored.withColumn("segment", F.concat_ws("", *rank_exprs))


def build_weekly_snapshots(
    attributed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Snapshot the main profile measures as of the start of each Monday from ``start_date`` through ``end_date``."""
    days = map(
        date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1)
    )
    mondays = [day for day in days if day.weekday() == 0]
    customer_days = attributed.groupBy(
        "customer_id", utc_date("session_start_at").alias("day")
    ).agg(
        F.count("*").alias("visits"),
        F.count("session_id").alias("sessions"),
        F.sum("transactions").alias("transactions"),
        F.sum("transaction_value").alias("value"),
        F.max(F.struct(*SESSION_ORDER, "session_channel_grouping")).alias("latest"),
    )
    # Repartition while there is still one row per customer and day, to avoid shuffling the exploded rows.
    prior_activity = (
        customer_days.repartition("customer_id")
        .withColumn("snapshot_date", F.explode(F.lit(mondays).cast("array<date>")))
        .withColumn("age", F.datediff("snapshot_date", "day").cast("bigint"))
        .where("age > 0")
    )
    return prior_activity.groupBy("snapshot_date", "customer_id").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("transactions").alias("total_transactions"),
        F.expr("zeroifnull(sum(value)) AS total_transaction_value"),
        *(
            F.expr(f"sum(if(age BETWEEN {min_age} AND {max_age}, visits, 0)) AS {name}")
            for name, (min_age, max_age) in RECENCY_BUCKETS.items()
        ),
        F.min("age").alias("days_since_last_session"),
        F.expr(
            "min(age) FILTER (WHERE transactions > 0) AS days_since_last_transaction"
        ),
        F.max("latest")["session_channel_grouping"].alias("channel_grouping_last"),
    )


def _align_to_first_qualifying_session(
    attributed: DataFrame, condition: Column
) -> DataFrame:
    """Join each session to its customer's first session matching ``condition``, dropping customers with no match.

    Adds that session's start time ``first_at`` and ``channel``, the time ``elapsed`` since it, and ``is_later``.
    """
    sort_key = F.struct(*SESSION_ORDER)
    earliest = F.min(
        F.struct(
            sort_key.alias("place"), F.col("session_channel_grouping").alias("channel")
        )
    )
    first_sessions = (
        attributed.where(condition).groupBy("customer_id").agg(earliest.alias("first"))
    )
    return join_lookup(
        attributed, first_sessions.select("customer_id", "first.*"), "customer_id"
    ).withColumns(
        {
            "first_at": F.col("place.session_start_at"),
            "elapsed": micros_between("place.session_start_at", "session_start_at"),
            "is_later": sort_key > F.col("place"),
        }
    )
