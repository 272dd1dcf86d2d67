WITH facts AS (
    SELECT *, date_trunc('month', session_start_at)::DATE AS month, session_channel_grouping AS channel
    FROM @session_facts
)
SELECT
    grouping(month, channel, device)::INT AS level, month, channel, device,
    count(DISTINCT fpc_id) AS users,
    count(*) AS sessions,
    count(*) FILTER (session_engaged = 1) AS sessions_engaged,
    sum(transactions)::BIGINT AS transactions,
    coalesce(sum(transaction_value), 0) AS revenue,
    avg((facts.transactions > 0)::INT) AS conversion_rate
FROM facts
GROUP BY CUBE (month, channel, device)
HAVING count(*) > 0
