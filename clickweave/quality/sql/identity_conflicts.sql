WITH identities AS (SELECT * FROM @customer_identities),
listed AS (
    SELECT customer_id, 'fpc_id' AS id_type, unnest(fpc_id, recursive := true) FROM identities
    UNION ALL SELECT customer_id, 'gclid', unnest(gclid, recursive := true) FROM identities
    UNION ALL SELECT customer_id, 'transaction_id', unnest(transaction_id, recursive := true) FROM identities
)
SELECT id_type, id, count(DISTINCT customer_id) AS customers,
    last(customer_id ORDER BY timestamp, customer_id) AS latest_customer_id, max(timestamp) AS last_seen_at
FROM listed
WHERE id IS NOT NULL
GROUP BY id_type, id
HAVING customers > 1
