WITH owned AS (SELECT * FROM @staged_events JOIN @device_customer_mapping USING (fpc_id)),
added AS (
    SELECT customer_id, items[1].item_id AS item_id, count(*) AS additions, max(event_time) AS last_added_at
    FROM owned
    WHERE event_name = 'add_to_cart' AND event_time >= DATE '2021-04-01' AND item_id IS NOT NULL
    GROUP BY ALL
),
bought AS (SELECT customer_id, event_time, unnest(items).item_id AS item_id FROM owned WHERE event_name = 'purchase')
SELECT added.*, item_name, list_price
FROM added
LEFT JOIN product_catalog USING (item_id)
WHERE NOT EXISTS (
    FROM bought
    WHERE bought.customer_id = added.customer_id AND bought.item_id = added.item_id AND event_time >= last_added_at)
