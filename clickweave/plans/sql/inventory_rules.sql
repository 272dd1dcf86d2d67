-- Rows and transactions per table and day, when the two session tables hold relations grouped and facts.
SELECT 'sessions_grouped' AS table_name, session_start_at::DATE AS date,
    count(*) AS row_count, sum(transactions)::BIGINT AS transactions
FROM grouped GROUP BY ALL
UNION ALL
SELECT 'fct_sessions', session_start_at::DATE, count(*), sum(transactions)::BIGINT FROM facts GROUP BY ALL
UNION ALL
SELECT 'fct_channel_performance', date, count(*), sum(transactions)::BIGINT
FROM @channel_performance_rules GROUP BY ALL
UNION ALL
SELECT 'dim_customer_identity', NULL, count(*), NULL FROM @identity_rules
UNION ALL
SELECT 'dim_customer', NULL, count(DISTINCT owners.customer_id), coalesce(sum(transactions), 0)::BIGINT
FROM facts JOIN @device_owner_rules owners USING (fpc_id)
