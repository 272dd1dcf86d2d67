WITH counted AS (
    SELECT *, count(*) OVER () AS all_events,
        count(*) FILTER (event_name = 'page_view') OVER (
            PARTITION BY fpc_id ORDER BY event_timestamp RANGE 59999999 PRECEDING) AS recent_views
    FROM @staged_events
    WHERE fpc_id IS NOT NULL
)
SELECT
    fpc_id,
    count(*) AS events,
    count(DISTINCT user_id) AS customers,
    max(recent_views) AS peak_views,
    peak_views > 30 AS is_fast,
    customers > 3 AS is_shared,
    events / max(all_events) AS event_share
FROM counted
GROUP BY fpc_id
HAVING is_fast OR is_shared
