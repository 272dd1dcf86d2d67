WITH timely AS (SELECT * FROM @timely_live_events WHERE fpc_id IS NOT NULL),
added AS (
    SELECT DISTINCT fpc_id, event_time AS added_at, items[1].item_id AS item_id
    FROM timely
    WHERE event_name = 'add_to_cart' AND item_id IS NOT NULL
),
bought AS (SELECT fpc_id, event_time, unnest(items).item_id AS item_id FROM timely WHERE event_name = 'purchase')
SELECT a.fpc_id, added_at, a.item_id, min(event_time) AS purchased_at, purchased_at IS NULL AS abandoned
FROM added a
LEFT JOIN bought b
    ON a.fpc_id = b.fpc_id AND a.item_id = b.item_id AND event_time BETWEEN added_at AND added_at + INTERVAL 1 HOUR
GROUP BY a.fpc_id, added_at, a.item_id
