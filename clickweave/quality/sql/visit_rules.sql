-- The visits of the devices in relation staged.
WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY fpc_id ORDER BY event_time) AS pause
    FROM staged
    WHERE fpc_id IS NOT NULL
),
numbered AS (
    SELECT *,
        1 + count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY fpc_id ORDER BY event_time)
            AS visit_number
    FROM paused
)
SELECT
    fpc_id, visit_number,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS events,
    count(DISTINCT session_id) AS logged_sessions,
    count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered
GROUP BY fpc_id, visit_number
