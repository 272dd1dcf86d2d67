WITH delivered AS (
    SELECT *, 'daily' AS delivery FROM @staged_events
    UNION ALL SELECT *, 'late' FROM @staged_late_events
),
counts AS (
    SELECT
        table_suffix, delivery,
        (try_strptime(table_suffix, '%Y%m%d')::DATE - event_time::DATE)::INT AS lag_days,
        count(*) AS events,
        count(DISTINCT session_id) AS sessions,
        count(*) FILTER (event_name = 'purchase') AS purchases
    FROM delivered
    WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND lag_days IS NOT NULL
    GROUP BY ALL
)
SELECT *, events / sum(events) OVER (PARTITION BY table_suffix) AS share FROM counts
