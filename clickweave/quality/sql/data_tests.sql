WITH facts AS (SELECT * FROM @session_facts),
tested(table_name, column_name, value) AS (
    SELECT 'fct_sessions', 'session_id', session_id FROM facts
    UNION ALL SELECT 'fct_sessions', 'fpc_id', fpc_id FROM facts
    UNION ALL SELECT 'dim_customer_identity', 'customer_id', customer_id FROM @identity_rules
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id FROM @customer_profiles
    UNION ALL SELECT 'fct_channel_performance', 'date', date::VARCHAR FROM @channel_performance_rules
),
counted AS (SELECT *, count(*) AS copies FROM tested GROUP BY ALL),
declared(table_name, column_name, test_name) AS (
    VALUES
        ('fct_sessions', 'session_id', 'unique'), ('fct_sessions', 'session_id', 'not_null'),
        ('fct_sessions', 'fpc_id', 'not_null'),
        ('dim_customer_identity', 'customer_id', 'unique'), ('dim_customer_identity', 'customer_id', 'not_null'),
        ('dim_customer', 'customer_id', 'unique'), ('dim_customer', 'customer_id', 'not_null'),
        ('fct_channel_performance', 'date', 'not_null')
)
SELECT
    table_name, column_name, test_name,
    coalesce(sum(copies), 0)::BIGINT AS rows_checked,
    CASE test_name
        WHEN 'unique' THEN count(value) FILTER (copies > 1)
        ELSE coalesce(sum(copies) FILTER (value IS NULL), 0)
    END::BIGINT AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM declared
LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, test_name
