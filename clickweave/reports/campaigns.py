"""Campaign reports that join paid clicks to sessions and orders by click id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import DAY, micros_between, utc_date
from clickweave.marts.sessions import latest_id
from clickweave.operators.joins import join_lookup
from clickweave.storage.folders import Folder

# The ad network accepts a conversion up to this long after the click.
CONVERSION_WINDOW = 90 * DAY

VOID_ORDER_STATUSES = ("cancelled", "refunded")

# Write ids verbatim and timestamps in UTC with microsecond precision.
UPLOAD_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def return_on_spend(sessions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute cost, sessions, revenue and return on ad spend (ROAS) per campaign and click date.

    Each session is attributed to its latest click. Sessions are pre-aggregated per click, so the join is
    one-to-one and cost is not double-counted.
    """
    click_metrics = (
        sessions.where("session_id IS NOT NULL")
        .groupBy(latest_id("gclid").alias("gclid"))
        .agg(
            F.count("*").alias("sessions"),
            F.sum("transactions").alias("transactions"),
            F.sum("transaction_value").alias("revenue"),
        )
    )
    return (
        clicks.join(click_metrics, "gclid", "left")
        .groupBy("campaign_id", utc_date("clicked_at").alias("click_date"))
        .agg(
            F.count("*").alias("clicks"),
            F.sum("cost_micros").alias("cost_micros"),
            F.count("sessions").alias("clicks_landed"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("sessions", "transactions", "revenue")
            ),
        )
        .withColumn(
            "return_on_spend", F.try_divide("revenue", F.col("cost_micros") / 1_000_000)
        )
    )


def match_offline_conversions(
    orders: DataFrame,
    identities: DataFrame,
    clicks: DataFrame,
    lookback: int = CONVERSION_WINDOW,
) -> DataFrame:
    """Match each non-void order to its customer's last ad click within the ``lookback`` window.

    The identity table keeps at most 100 clicks per customer. They are collected into one array, so the
    lookup join does not fan out the order rows.
    """
    customer_clicks = (
        identities.select("customer_id", F.explode("gclid.id").alias("gclid"))
        .transform(join_lookup, clicks, "gclid")
        .groupBy("customer_id")
        .agg(
            F.collect_list(F.struct("clicked_at", "gclid", "campaign_id")).alias(
                "clicks"
            )
        )
    )
    valid_orders = orders.where(~F.col("order_status").isin(*VOID_ORDER_STATUSES))
    eligible_clicks = F.filter(
        "clicks",
        lambda click: micros_between(click.clicked_at, "ordered_at").between(
            0, lookback
        ),
    )
    return (
        join_lookup(valid_orders, customer_clicks, "customer_id")
        .withColumn("click", F.array_max(eligible_clicks))
        .where("click IS NOT NULL")
        .select(
            "order_id",
            "customer_id",
            "ordered_at",
            "amount_cents",
            "click.gclid",
            "click.campaign_id",
            "click.clicked_at",
        )
    )


def write_conversion_upload(conversions: DataFrame, folder: Folder) -> None:
    """Write offline conversions as CSV files with a header, partitioned by UTC order date."""
    output = conversions.withColumn("order_date", utc_date("ordered_at")).hint(
        "rebalance", "order_date"
    )
    output.write.options(**UPLOAD_CSV_OPTIONS).partitionBy("order_date").mode(
        "overwrite"
    ).csv(folder.path)
