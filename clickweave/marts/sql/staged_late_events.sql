-- The staged rows of the late deliveries, with all columns.
WITH raw_events AS (SELECT * FROM late_events WHERE table_suffix BETWEEN '20210101' AND '20210501')
SELECT * FROM @visitor_event_rules
