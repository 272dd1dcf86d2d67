WITH staged AS (SELECT * FROM @staged_events),
totals AS (SELECT * FROM @table_totals_rules),
failed AS (SELECT table_name, count(*) AS tests FROM @data_tests WHERE status = 'fail' GROUP BY table_name)
SELECT totals.*, coalesce(tests, 0) AS failed_tests FROM totals LEFT JOIN failed USING (table_name)
