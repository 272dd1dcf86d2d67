-- Rows and transactions of each of the five tables that are built from relation staged.
WITH facts AS (SELECT * FROM @session_rules),
grouped AS (SELECT * FROM facts),
stored(table_name) AS (
    VALUES ('sessions_grouped'), ('fct_sessions'), ('dim_customer_identity'), ('dim_customer'),
        ('fct_channel_performance')
)
SELECT table_name, coalesce(sum(row_count), 0)::BIGINT AS row_count,
    CASE WHEN table_name NOT LIKE 'dim%' THEN count(date) END AS days,
    CASE WHEN table_name <> 'dim_customer_identity' THEN coalesce(sum(transactions), 0)::BIGINT END AS transactions
FROM stored LEFT JOIN @inventory_rules USING (table_name)
GROUP BY table_name
