WITH merged AS (
    SELECT * EXCLUDE (table_suffix), min(table_suffix) AS table_suffix, count(*) AS copies
    FROM (SELECT * FROM web_events UNION ALL SELECT * FROM late_events)
    GROUP BY ALL
)
SELECT table_suffix, user_pseudo_id, event_timestamp, event_name, copies FROM merged
