WITH earlier AS (
    WITH staged AS (SELECT * FROM @staged_events WHERE table_suffix <= '20210420')
    SELECT * FROM @table_totals_rules
),
later AS (
    WITH staged AS (SELECT * FROM @staged_events)
    SELECT * FROM @table_totals_rules
),
attempts(attempt, outcome, published_attempt) AS (
    VALUES (1, 'published', 1), (2, 'failed', 1), (3, 'failed', 1)
    UNION ALL SELECT 4, if(sum(row_count) > 0, 'rejected', 'published'), if(sum(row_count) > 0, 1, 4) FROM earlier
)
SELECT attempt, table_name, outcome, published_attempt, row_count, transactions FROM attempts, earlier
UNION ALL
SELECT 5, table_name, 'published', 5, row_count, transactions FROM later
