-- The identity table of relation facts.
WITH signed_in AS (
    SELECT * REPLACE (customer_id[1].id AS customer_id) FROM facts WHERE len(customer_id) > 0
),
sightings AS (
    SELECT customer_id, 'device' AS kind, session_start_at AS seen_at, fpc_id AS id FROM signed_in
    UNION ALL SELECT customer_id, 'click', unnest(gclid, recursive := true) FROM signed_in
    UNION ALL SELECT customer_id, 'sale', unnest(transaction_id, recursive := true) FROM signed_in
),
newest AS (
    SELECT customer_id, kind, {'timestamp': max(seen_at), 'id': id} AS entry,
        row_number() OVER (PARTITION BY customer_id, kind ORDER BY max(seen_at) DESC, id DESC NULLS LAST) AS place
    FROM sightings
    GROUP BY customer_id, kind, id
    QUALIFY place <= 100
)
SELECT
    customer_id,
    max(entry.timestamp) FILTER (kind = 'device') AS last_session_at,
    list(entry ORDER BY place) FILTER (kind = 'device') AS fpc_id,
    coalesce(list(entry ORDER BY place) FILTER (kind = 'click'), []) AS gclid,
    coalesce(list(entry ORDER BY place) FILTER (kind = 'sale'), []) AS transaction_id
FROM newest
GROUP BY customer_id
