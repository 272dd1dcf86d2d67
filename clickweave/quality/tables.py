"""Data quality audits of the core tables: stale dates and reliability of customer identity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import utc_date
from clickweave.marts.identity import IDENTITY_LISTS
from clickweave.marts.sessions import SESSION_KEY


def find_stale_days(loaded_events: DataFrame, late_events: DataFrame) -> DataFrame:
    """Return the session dates to backfill for late-arriving staged events, with the change in each metric.

    If a late event moves a session to an earlier date, both dates are affected and its purchases move with it.
    """
    events = loaded_events.withColumn("is_late", F.lit(False)).unionByName(
        late_events.withColumn("is_late", F.lit(True))
    )

    def aggregate_session(sign: int, predicate: str) -> Column:
        """Aggregate the session's events matching ``predicate`` into a signed contribution to its date."""
        session_start = F.expr(
            f"timestamp_micros(min(event_timestamp) FILTER (WHERE {predicate}))"
        )
        return F.struct(
            utc_date(session_start).alias("date"),
            F.lit(sign).alias("sign"),
            F.expr(
                f"count_if({predicate} AND event_name = 'purchase') AS transactions"
            ),
            F.expr(
                f"zeroifnull(sum(ecommerce.purchase_revenue) FILTER (WHERE {predicate})) AS revenue"
            ),
        )

    session_deltas = (
        events.groupBy(*SESSION_KEY)
        .agg(
            aggregate_session(-1, "NOT is_late").alias("old"),
            aggregate_session(1, "true").alias("new"),
            F.count_if("is_late").alias("late"),
        )
        .where("late > 0")
        .selectExpr("late", "old.date <> new.date AS moves", "inline(array(old, new))")
        .where("date IS NOT NULL")
    )
    return session_deltas.groupBy("date").agg(
        F.expr("sum(if(sign > 0, late, 0)) AS late_events"),
        F.expr("count_if(sign > 0 OR moves) AS touched_sessions"),
        F.expr("sum(sign) AS session_change"),
        F.expr("sum(sign * transactions) AS transaction_change"),
        F.expr("sum(sign * revenue) AS revenue_change"),
    )


def compute_stitching_coverage(attributed_sessions: DataFrame) -> DataFrame:
    """Aggregate daily sessions and revenue by customer ``link`` type. The input must include unowned devices.

    Customer profiles cover ``signed_in`` sessions and anonymous sessions ``stitched`` through their device.
    They exclude the remaining ``anonymous`` sessions and sign-ins on ``unowned`` devices, such as kiosks or relays.
    """
    link_type = F.expr(
        """CASE WHEN customer_id IS NOT NULL THEN if(signed_in, 'signed_in', 'stitched')
            ELSE if(signed_in, 'unowned', 'anonymous') END AS link"""
    )
    return attributed_sessions.groupBy(
        utc_date("session_start_at").alias("date"), link_type
    ).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("fpc_id").alias("devices"),
        F.sum("transactions").alias("transactions"),
        F.expr("zeroifnull(sum(transaction_value)) AS revenue"),
    )


def find_conflicting_ids(identities: DataFrame) -> DataFrame:
    """Return device, ad click and transaction ids linked to multiple customers, with the latest customer for each."""
    latest = F.max(F.struct("timestamp", "customer_id"))
    return (
        identities.unpivot("customer_id", list(IDENTITY_LISTS), "id_type", "entries")
        .select("customer_id", "id_type", F.inline("entries"))
        .where("id IS NOT NULL")
        .groupBy("id_type", "id")
        .agg(
            F.count("*").alias("customers"),
            latest["customer_id"].alias("latest_customer_id"),
            latest["timestamp"].alias("last_seen_at"),
        )
        .where("customers > 1")
    )
