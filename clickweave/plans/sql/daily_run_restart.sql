-- The channel table after an undisturbed catch-up run.
WITH events AS (SELECT * FROM @staged_events),
stored AS (WITH staged AS (FROM events WHERE table_suffix <= '20210420') FROM @session_rules),
run AS (SELECT DATE '2021-05-01' AS today, 1 AS look_back),
facts AS (SELECT * FROM @session_load_rules)
SELECT * FROM @channel_performance_rules
