WITH expected AS (
    SELECT strftime(day, '%Y%m%d') AS table_suffix
    FROM generate_series(DATE '2021-01-01', DATE '2021-05-01', INTERVAL 1 DAY) days(day)
)
SELECT
    table_suffix,
    count(event_timestamp) AS events,
    count(DISTINCT user_pseudo_id) AS devices,
    make_timestamp(min(event_timestamp)) AS first_event_at,
    make_timestamp(max(event_timestamp)) AS last_event_at
FROM expected
LEFT JOIN web_events USING (table_suffix)
GROUP BY table_suffix
