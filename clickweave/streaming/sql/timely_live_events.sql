-- The live rows of visitors that arrive within an hour of their time.
WITH raw_events AS (SELECT * FROM live_events WHERE epoch_us(arrived_at) - event_timestamp <= 3600000000)
SELECT * FROM @visitor_event_rules
