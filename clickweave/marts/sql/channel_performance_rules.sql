-- The daily channel table of relation facts.
SELECT
    session_start_at::DATE AS date, session_source, session_medium, session_channel_grouping,
    count(DISTINCT fpc_id) AS users,
    count(*) AS sessions,
    count(*) FILTER (session_engagement_time > 10) AS sessions_engaged_10s,
    count(*) FILTER (session_engagement_time > 30) AS sessions_engaged_30s,
    sum(newsletter_subscription)::BIGINT AS newsletter_subscriptions,
    sum(transactions)::BIGINT AS transactions,
    sum(transaction_value) AS total_transaction_value
FROM facts
GROUP BY ALL
