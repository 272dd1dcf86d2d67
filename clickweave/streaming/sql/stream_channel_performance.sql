WITH staged AS (SELECT * FROM @all_staged_events), facts AS (SELECT * FROM @session_rules)
SELECT * FROM @channel_performance_rules
