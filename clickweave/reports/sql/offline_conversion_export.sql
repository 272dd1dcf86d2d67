WITH known AS (SELECT customer_id, unnest(gclid).id AS gclid FROM @customer_identities)
SELECT order_id, customer_id, ordered_at, amount_cents, gclid, campaign_id, clicked_at
FROM @current_orders
JOIN known USING (customer_id)
JOIN ad_clicks USING (gclid)
WHERE order_status NOT IN ('cancelled', 'refunded')
    AND epoch_us(ordered_at) - epoch_us(clicked_at) BETWEEN 0 AND 90 * 86400000000
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY clicked_at DESC, gclid DESC) = 1
