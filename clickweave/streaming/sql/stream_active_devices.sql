WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(5 * unnest(range(6))) AS window_start
    FROM @timely_live_events
)
SELECT window_start, lower(geo.country) AS country, count(DISTINCT fpc_id) AS active_devices,
    count(*) AS events, count(*) FILTER (event_name = 'purchase') AS purchases
FROM windowed
GROUP BY ALL
