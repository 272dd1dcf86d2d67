WITH facts AS (SELECT * FROM @session_facts)
SELECT * FROM @attribution_rules
