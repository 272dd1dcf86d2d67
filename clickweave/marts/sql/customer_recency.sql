SELECT
    customer_id, sessions_1d_7d, sessions_7d_30d, sessions_30d_90d,
    days_since_last_session, days_since_last_transaction
FROM @customer_profiles
