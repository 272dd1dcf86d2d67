WITH staged AS (SELECT * FROM @staged_events WHERE table_suffix BETWEEN '20210201' AND '20210420'),
facts AS (SELECT * FROM @session_rules),
dated AS (
    SELECT session_channel_grouping AS channel, owners.customer_id, transactions, transaction_value,
        ceil((DATE '2021-04-20' - session_start_at::DATE) / 28) AS periods_ago
    FROM facts
    LEFT JOIN @device_owner_rules owners USING (fpc_id)
),
typed AS (
    SELECT *,
        CASE
            WHEN customer_id IS NULL THEN 'unknown'
            WHEN periods_ago = max(periods_ago) OVER (PARTITION BY customer_id) THEN 'new'
            ELSE 'returning'
        END AS customer_type
    FROM dated
)
SELECT channel, customer_type,
    count(*) FILTER (periods_ago = 1) AS sessions,
    count(DISTINCT customer_id) FILTER (periods_ago = 1) AS customers,
    coalesce(sum(transactions) FILTER (periods_ago = 1), 0)::BIGINT AS transactions,
    coalesce(sum(transaction_value) FILTER (periods_ago = 1), 0) AS revenue,
    count(*) FILTER (periods_ago = 2) AS previous_sessions,
    count(DISTINCT customer_id) FILTER (periods_ago = 2) AS previous_customers,
    coalesce(sum(transactions) FILTER (periods_ago = 2), 0)::BIGINT AS previous_transactions,
    coalesce(sum(transaction_value) FILTER (periods_ago = 2), 0) AS previous_revenue
FROM typed
WHERE periods_ago IN (1, 2)
GROUP BY ALL
