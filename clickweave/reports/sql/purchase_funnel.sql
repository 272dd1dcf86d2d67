WITH staged AS (SELECT * FROM @staged_events WHERE session_id IS NOT NULL),
views AS (SELECT session_id, min(event_time) AS reached FROM staged WHERE event_name = 'view_item' GROUP BY ALL),
carts AS (
    SELECT session_id, min(event_time) AS reached FROM staged JOIN views USING (session_id)
    WHERE event_name = 'add_to_cart' AND event_time >= views.reached GROUP BY ALL
),
checkouts AS (
    SELECT session_id, min(event_time) AS reached FROM staged JOIN carts USING (session_id)
    WHERE event_name = 'begin_checkout' AND event_time >= carts.reached GROUP BY ALL
),
sales AS (
    SELECT session_id, min(event_time) AS reached FROM staged JOIN checkouts USING (session_id)
    WHERE event_name = 'purchase' AND event_time >= checkouts.reached GROUP BY ALL
)
SELECT
    session_channel_grouping AS channel, device, count(*) AS sessions,
    count(views.reached) AS viewed, count(carts.reached) AS carted,
    count(checkouts.reached) AS checked_out, count(sales.reached) AS purchased
FROM @session_rules
LEFT JOIN views USING (session_id)
LEFT JOIN carts USING (session_id)
LEFT JOIN checkouts USING (session_id)
LEFT JOIN sales USING (session_id)
GROUP BY ALL
