-- The owner of each device of relation facts.
WITH links AS (SELECT customer_id, unnest(fpc_id, recursive := true) FROM @identity_rules)
SELECT id AS fpc_id, customer_id, count(*) OVER (PARTITION BY id) AS customers, timestamp AS last_seen_at
FROM links
WHERE id IS NOT NULL
QUALIFY customers <= 3 AND row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, customer_id DESC) = 1
