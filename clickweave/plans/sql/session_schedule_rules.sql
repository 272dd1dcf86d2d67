-- The stored sessions after a first load and three daily runs, with the look_back of relation rule.
WITH events AS (SELECT * FROM @staged_events),
first_load AS (WITH staged AS (FROM events WHERE table_suffix <= '20210427') FROM @session_rules),
first_run AS (
    WITH stored AS (FROM first_load), run AS (SELECT DATE '2021-04-29' AS today, * FROM rule)
    FROM @session_load_rules
),
second_run AS (
    WITH stored AS (FROM first_run), run AS (SELECT DATE '2021-04-30' AS today, * FROM rule)
    FROM @session_load_rules
),
third_run AS (
    WITH stored AS (FROM second_run), run AS (SELECT DATE '2021-05-01' AS today, * FROM rule)
    FROM @session_load_rules
)
SELECT * FROM third_run
