"""Schemas of the five core warehouse tables."""

ID_LIST = "array<struct<timestamp:timestamp,id:string>>"
INTERACTION_LIST = "array<struct<event_timestamp:bigint,event_name:string,item_id:string,item_category:string>>"

_SESSION_IDENTITY = {
    "fpc_id": "string",
    "session_id": "string",
    "customer_id": ID_LIST,
    "gclid": ID_LIST,
    "transaction_id": ID_LIST,
    "session_start_at": "timestamp",
    "session_engaged": "bigint",
    "session_engagement_time": "double",
    "user_first_touch_at": "timestamp",
    "user_source": "string",
    "user_medium": "string",
    "user_campaign": "string",
    "user_channel_grouping": "string",
    "device": "string",
    "os": "string",
    "browser": "string",
    "country": "string",
    "city": "string",
}

_SESSION_OUTCOMES = {
    "newsletter_subscription": "bigint",
    "transactions": "bigint",
    "transaction_value": "double",
    "item_interactions": INTERACTION_LIST,
}

SESSIONS_GROUPED = {
    **_SESSION_IDENTITY,
    "session_channel": "struct<source:string,medium:string,campaign:string>",
    **_SESSION_OUTCOMES,
}

FCT_SESSIONS = {
    **_SESSION_IDENTITY,
    "session_source": "string",
    "session_medium": "string",
    "session_campaign": "string",
    "session_channel_grouping": "string",
    **_SESSION_OUTCOMES,
}

DIM_CUSTOMER_IDENTITY = {
    "customer_id": "string",
    "last_session_at": "timestamp",
    "fpc_id": ID_LIST,
    "gclid": ID_LIST,
    "transaction_id": ID_LIST,
}

DIM_CUSTOMER = {
    "customer_id": "string",
    "user_first_touch_at": "timestamp_ntz",
    "first_session_at": "timestamp_ntz",
    "last_session_at": "timestamp_ntz",
    "last_transaction_at": "timestamp_ntz",
    "sessions": "bigint",
    "sessions_1d_7d": "bigint",
    "sessions_7d_30d": "bigint",
    "sessions_30d_90d": "bigint",
    "sessions_engaged": "bigint",
    "engagement_time_avg": "double",
    "newsletter_subscription": "bigint",
    "newsletter_subscription_at": "timestamp",
    "total_transactions": "bigint",
    "total_transaction_value": "double",
    "devices": "bigint",
    "channels": "bigint",
    "days_since_last_session": "bigint",
    "days_since_last_transaction": "bigint",
    "device_first": "string",
    "device_last": "string",
    "device_most_freq": "string",
    "os_last": "string",
    "os_most_freq": "string",
    "browser_last": "string",
    "browser_most_freq": "string",
    "user_source": "string",
    "user_medium": "string",
    "user_campaign": "string",
    "user_channel_grouping": "string",
    "channel_grouping_first": "string",
    "channel_grouping_last": "string",
    "last_viewed_items": "string",
    "most_viewed_items": "string",
    "most_viewed_categories": "string",
}

FCT_CHANNEL_PERFORMANCE = {
    "date": "date",
    "session_source": "string",
    "session_medium": "string",
    "session_channel_grouping": "string",
    "users": "bigint",
    "sessions": "bigint",
    "sessions_engaged_10s": "bigint",
    "sessions_engaged_30s": "bigint",
    "newsletter_subscriptions": "bigint",
    "transactions": "bigint",
    "total_transaction_value": "double",
}

# Listed in build order.
TABLES = {
    "sessions_grouped": SESSIONS_GROUPED,
    "fct_sessions": FCT_SESSIONS,
    "dim_customer_identity": DIM_CUSTOMER_IDENTITY,
    "dim_customer": DIM_CUSTOMER,
    "fct_channel_performance": FCT_CHANNEL_PERFORMANCE,
}
