SELECT
    customer_id, user_first_touch_at, first_session_at, last_session_at, last_transaction_at, sessions,
    sessions_engaged, engagement_time_avg, newsletter_subscription, newsletter_subscription_at,
    total_transactions, total_transaction_value, devices, channels,
    user_source, user_medium, user_campaign, user_channel_grouping
FROM @customer_profiles
