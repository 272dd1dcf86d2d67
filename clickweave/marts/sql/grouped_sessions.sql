WITH staged AS (SELECT * FROM @staged_events)
SELECT * EXCLUDE (session_source, session_medium, session_campaign, session_channel_grouping)
FROM @session_rules
