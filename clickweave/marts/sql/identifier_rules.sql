-- The newest 100 ids of each kind per session of relation staged.
WITH sightings AS (
    SELECT fpc_id, session_id, event_time,
        unnest(['customer_id', 'gclid', 'transaction_id']) AS id_type,
        unnest([user_id, gclid, ecommerce.transaction_id]) AS id
    FROM staged
)
SELECT
    fpc_id, session_id, id_type,
    row_number() OVER (PARTITION BY fpc_id, session_id, id_type ORDER BY max(event_time) DESC, id DESC)::INT
        AS position,
    id, max(event_time) AS timestamp
FROM sightings
WHERE id IS NOT NULL
GROUP BY fpc_id, session_id, id_type, id
QUALIFY position <= 100
