WITH staged AS (SELECT * FROM @staged_events)
SELECT * FROM @first_channel_rules
