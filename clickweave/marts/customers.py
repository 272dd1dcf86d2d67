"""Customer profiles, built from sessions attributed to customers by ``identity.attribute_sessions``.

Measures are named aggregate expressions, so any subset can be computed in a single aggregation.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import utc_date, to_utc_timestamp_ntz
from clickweave.marts import schemas
from clickweave.marts.identity import OUTCOME_COLUMNS, SESSION_ORDER
from clickweave.operators.ranking import mode_per_group, top_k_per_group
from clickweave.storage.folders import materialize

# Inclusive range of session ages, in days, for each recency column.
RECENCY_BUCKETS = {
    "sessions_1d_7d": (0, 7),
    "sessions_7d_30d": (8, 30),
    "sessions_30d_90d": (31, 90),
}

# The number of items and categories listed in a profile, and the number of recent sessions they are taken from.
TOP_ITEMS = 5
ITEM_SESSIONS = 200

DEVICE_ATTRIBUTES = ("device", "os", "browser")

# Session columns read only by ``lifetime_measures``.
TOTAL_INPUT_COLUMNS = (
    "session_engaged",
    "session_engagement_time",
    "newsletter_subscription",
    "user_first_touch_at",
    "user_source",
    "user_medium",
    "user_campaign",
    "user_channel_grouping",
)

# Session columns that a profile needs in addition to ids, start time, channel and purchases.
PROFILE_INPUT_COLUMNS = (*TOTAL_INPUT_COLUMNS, *DEVICE_ATTRIBUTES, "item_interactions")


def customer_profiles(attributed_sessions: DataFrame, today: date) -> DataFrame:
    """Build the ``dim_customer`` table. The input feeds three aggregations, so it is materialized first."""
    sessions = materialize(
        attributed_sessions.select(
            "customer_id", *SESSION_ORDER, *OUTCOME_COLUMNS, *PROFILE_INPUT_COLUMNS
        )
    )
    measures = lifetime_measures() | recency_measures(today) | first_last_measures()
    # Computing the mode already counts device types, which avoids the extra shuffle of a distinct count.
    del measures["devices"]
    return (
        aggregate_by_customer(sessions, measures)
        .join(get_most_frequent_attributes(sessions, devices="device"), "customer_id")
        .join(get_top_items(sessions), "customer_id")
        .select(*schemas.DIM_CUSTOMER)
    )


def aggregate_by_customer(
    attributed_sessions: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate sessions to one row per customer with the given measures."""
    return attributed_sessions.groupBy("customer_id").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def lifetime_measures() -> dict[str, Column]:
    """Return aggregates for lifetime counts, sums, dates and acquisition attributes."""
    session_start = F.col("session_start_at")
    engaged_count = F.count_if(F.col("session_engaged") == 1)
    return {
        "user_first_touch_at": to_utc_timestamp_ntz(F.min("user_first_touch_at")),
        "first_session_at": to_utc_timestamp_ntz(F.min(session_start)),
        "last_session_at": to_utc_timestamp_ntz(F.max(session_start)),
        "last_transaction_at": to_utc_timestamp_ntz(_last_purchase_at()),
        "sessions": F.count("session_id"),
        "sessions_engaged": engaged_count,
        "engagement_time_avg": F.try_divide(
            F.sum("session_engagement_time"), engaged_count
        ),
        "newsletter_subscription": F.max("newsletter_subscription"),
        "newsletter_subscription_at": F.max(
            F.when(F.col("newsletter_subscription") == 1, session_start)
        ),
        **purchase_measures(),
        "devices": F.count_distinct("device"),
        # There are only 18 channels, so collect_set is safe and avoids the Expand step of a second distinct count.
        "channels": F.array_size(F.collect_set("session_channel_grouping")).cast(
            "bigint"
        ),
        **{
            name: F.max(name)
            for name in ("user_source", "user_medium", "user_campaign")
        },
        "user_channel_grouping": F.max("user_channel_grouping"),
    }


def purchase_measures() -> dict[str, Column]:
    """Return aggregates for the total count and value of purchases."""
    return {
        "total_transactions": F.sum("transactions"),
        "total_transaction_value": F.zeroifnull(F.sum("transaction_value")),
    }


def recency_measures(today: date) -> dict[str, Column]:
    """Return aggregates for sessions per recency bucket and calendar days since the last session and last purchase."""

    def days_since(timestamp: Column) -> Column:
        return F.datediff(F.lit(today), utc_date(timestamp)).cast("bigint")

    session_age = days_since(F.col("session_start_at"))
    return {
        **{
            name: F.count_if(session_age.between(*bounds))
            for name, bounds in RECENCY_BUCKETS.items()
        },
        "days_since_last_session": days_since(F.max("session_start_at")),
        "days_since_last_transaction": days_since(_last_purchase_at()),
    }


def first_last_measures() -> dict[str, Column]:
    """Return aggregates for first and last attribute values, ignoring nulls separately for each attribute."""

    def with_sort_key(name: str) -> Column:
        return F.when(
            F.isnotnull(name), F.struct(*SESSION_ORDER, F.col(name).alias("value"))
        )

    return {
        "device_first": F.min(with_sort_key("device"))["value"],
        "device_last": F.max(with_sort_key("device"))["value"],
        "os_last": F.max(with_sort_key("os"))["value"],
        "browser_last": F.max(with_sort_key("browser"))["value"],
        "channel_grouping_first": F.min(with_sort_key("session_channel_grouping"))[
            "value"
        ],
        "channel_grouping_last": F.max(with_sort_key("session_channel_grouping"))[
            "value"
        ],
    }


def get_most_frequent_attributes(
    attributed_sessions: DataFrame, **distinct_counts: str
) -> DataFrame:
    """Return each customer's most frequent device type, operating system and browser, by session count."""
    mode_columns = {f"{name}_most_freq": name for name in DEVICE_ATTRIBUTES}
    return mode_per_group(
        attributed_sessions, ["customer_id"], mode_columns, distinct_counts
    )


def get_top_items(
    attributed_sessions: DataFrame, k: int = TOP_ITEMS, sessions: int = ITEM_SESSIONS
) -> DataFrame:
    """Return each customer's ``k`` last viewed items and most viewed items and categories as pipe-delimited strings.

    Only the latest ``sessions`` sessions are used. This bounds the views per customer, so every step after the
    rank limit stays partitioned by customer and needs no further shuffle.
    """
    recent_sessions = top_k_per_group(
        attributed_sessions, ["customer_id"], list(map(F.desc, SESSION_ORDER)), sessions
    )
    is_view = F.col("event_name") == "view_item"
    view_stats = (
        recent_sessions.select("customer_id", F.inline_outer("item_interactions"))
        .withColumn("is_item", F.explode(F.lit([True, False])))
        .groupBy(
            "customer_id",
            "is_item",
            F.expr("if(is_item, item_id, item_category) AS value"),
        )
        .agg(
            F.count_if(is_view).alias("views"),
            F.max(F.when(is_view, F.col("event_timestamp"))).alias("latest"),
        )
    )

    def build_sort_key(is_item: bool, measure: str) -> Column:
        is_candidate = (F.col("is_item") == is_item) & (F.col("views") > 0)
        return F.when(
            is_candidate, F.struct(-F.col(measure), F.isnull("value"), "value")
        )

    def concat_top_k(name: str) -> Column:
        return F.array_join(
            F.slice(F.sort_array(F.collect_list(name)), 1, k)["value"], "|"
        ).alias(name)

    # Project the sort keys first so they use codegen; Spark interprets the argument of collect_list row by row.
    sort_keys = {
        "last_viewed_items": build_sort_key(True, "latest"),
        "most_viewed_items": build_sort_key(True, "views"),
        "most_viewed_categories": build_sort_key(False, "views"),
    }
    return (
        view_stats.withColumns(sort_keys)
        .groupBy("customer_id")
        .agg(*map(concat_top_k, sort_keys))
    )


def _last_purchase_at() -> Column:
    return F.max(F.when(F.col("transactions") > 0, F.col("session_start_at")))
