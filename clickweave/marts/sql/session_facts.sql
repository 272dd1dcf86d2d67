WITH staged AS (SELECT * FROM @staged_events)
SELECT * EXCLUDE (session_channel) FROM @session_rules
