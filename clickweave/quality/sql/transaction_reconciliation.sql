WITH tracked AS (
    SELECT ecommerce.transaction_id AS transaction_id, count(*) AS purchases,
        round(max(ecommerce.purchase_revenue) * 100)::BIGINT AS tracked_cents
    FROM @staged_events
    WHERE event_name = 'purchase'
    GROUP BY ALL
),
booked AS (
    SELECT transaction_id, count(*) AS bookings, sum(amount_cents)::BIGINT AS order_cents
    FROM @current_orders
    GROUP BY ALL
)
SELECT
    transaction_id, coalesce(purchases, 0) AS tracked_events, tracked_cents,
    coalesce(bookings, 0) AS orders, order_cents,
    CASE
        WHEN purchases IS NULL THEN 'untracked'
        WHEN bookings IS NULL THEN 'no_order'
        WHEN tracked_cents = order_cents THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM tracked
FULL JOIN booked USING (transaction_id)
WHERE transaction_id NOT IN ('', '(not set)')
