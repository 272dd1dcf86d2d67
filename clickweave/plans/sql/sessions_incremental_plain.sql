WITH rule AS (SELECT 0 AS look_back)
SELECT
    fpc_id, session_id, session_start_at, session_engaged, session_engagement_time,
    newsletter_subscription, transactions, transaction_value
FROM @session_schedule_rules
