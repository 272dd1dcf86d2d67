"""Period-over-period comparison using only warehouse tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import ONE_DAY
from clickweave.marts.warehouse import SESSION_DATE, DateRange, Warehouse
from clickweave.operators.joins import join_lookup

log = logging.getLogger(__name__)

PERIOD_DAYS = 28


def compare_periods(
    warehouse: Warehouse, today: date, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compare sessions, customers and sales in the ``days`` before today with the previous period.

    Results are grouped by channel and customer type. A customer is ``new`` in the period of their first stored
    session and ``returning`` in any other. Sessions on unowned devices are ``unknown``. Only the session
    partitions in the two periods are read.
    """
    snapshot = warehouse.snapshot()
    length = days * ONE_DAY
    current, previous = (
        DateRange(today - offset * length, today - (offset - 1) * length - ONE_DAY)
        for offset in (1, 2)
    )
    for period in (previous, current):
        if snapshot.fct_sessions.read_days(period).isEmpty():
            log.warning(
                "%s has no sessions from %s to %s",
                snapshot.root.path,
                period.first,
                period.last,
            )

    # Pre-aggregate sessions per customer so that hot keys cannot skew the join or a distinct count.
    customer_totals = (
        snapshot.attributed_sessions(
            DateRange(previous.first, current.last), keep_unowned=True
        )
        .groupBy(
            "session_channel_grouping",
            "customer_id",
            current.holds(SESSION_DATE).alias("is_current"),
        )
        .agg(F.count("*"), F.sum("transactions"), F.sum("transaction_value"))
        .toDF(
            "channel",
            "customer_id",
            "is_current",
            "sessions",
            "transactions",
            "revenue",
        )
    )
    acquisition_dates = snapshot.read("dim_customer").selectExpr(
        "customer_id", "date(first_session_at) AS first_day"
    )
    is_current = F.col("is_current")
    is_new = F.when(is_current, current.holds("first_day")).otherwise(
        previous.holds("first_day")
    )
    customer_type = (
        F.when(F.isnull("customer_id"), "unknown")
        .when(is_new, "new")
        .otherwise("returning")
    )
    enriched = join_lookup(
        customer_totals, acquisition_dates, "customer_id", "left"
    ).withColumn("customers", F.expr("nvl2(customer_id, 1, 0)"))
    return enriched.groupBy("channel", customer_type.alias("customer_type")).agg(
        *(
            F.zeroifnull(F.sum(F.when(in_period, F.col(measure)))).alias(
                prefix + measure
            )
            for prefix, in_period in (("", is_current), ("previous_", ~is_current))
            for measure in ("sessions", "customers", "transactions", "revenue")
        )
    )
