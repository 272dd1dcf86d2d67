WITH staged AS (SELECT * FROM @staged_events WHERE session_id IS NOT NULL),
landings AS (
    SELECT session_id, first(page ORDER BY event_timestamp, page) AS landing_page
    FROM staged
    WHERE event_name = 'page_view' AND page IS NOT NULL
    GROUP BY session_id
)
SELECT
    landing_page, session_channel_grouping AS channel, count(*) AS sessions,
    count(*) FILTER (session_engaged = 0) AS bounces,
    count(*) FILTER (transactions > 0) AS converting_sessions,
    coalesce(sum(transaction_value), 0) AS revenue
FROM @session_rules
LEFT JOIN landings USING (session_id)
GROUP BY ALL
