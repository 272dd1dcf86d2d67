SELECT
    fpc_id, session_id, customer_id, session_start_at, session_engaged, session_engagement_time,
    session_source, session_medium, session_channel_grouping,
    newsletter_subscription, transactions, transaction_value
FROM @session_facts
