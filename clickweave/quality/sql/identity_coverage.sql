WITH facts AS (SELECT * FROM @session_facts)
SELECT
    session_start_at::DATE AS date,
    CASE
        WHEN owners.customer_id IS NOT NULL AND len(facts.customer_id) > 0 THEN 'signed_in'
        WHEN owners.customer_id IS NOT NULL THEN 'stitched'
        WHEN len(facts.customer_id) > 0 THEN 'unowned'
        ELSE 'anonymous'
    END AS link,
    count(*) AS sessions, count(DISTINCT fpc_id) AS devices, sum(transactions)::BIGINT AS transactions,
    coalesce(sum(transaction_value), 0) AS revenue
FROM facts
LEFT JOIN @device_owner_rules owners USING (fpc_id)
GROUP BY ALL
