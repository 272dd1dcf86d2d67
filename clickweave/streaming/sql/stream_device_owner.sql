WITH raw_events AS (SELECT * FROM live_events WHERE user_pseudo_id IS NOT NULL AND user_id IS NOT NULL)
SELECT
    fpc_id,
    CASE WHEN count(DISTINCT user_id) <= 3 THEN last(user_id ORDER BY event_time, user_id) END AS customer_id,
    count(DISTINCT user_id) AS customers, min(event_time) AS first_seen_at, max(event_time) AS last_seen_at
FROM @visitor_event_rules
GROUP BY fpc_id
