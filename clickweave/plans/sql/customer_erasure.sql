WITH customers AS (SELECT id_value FROM erasure_requests WHERE id_type = 'customer'),
devices AS (SELECT id_value FROM erasure_requests WHERE id_type = 'device'),
owned AS (SELECT fpc_id FROM @device_customer_mapping WHERE customer_id IN (FROM customers)),
marked AS (
    SELECT table_suffix,
        user_id IN (FROM customers) OR user_pseudo_id IN (FROM devices)
            OR (user_id IS NULL AND user_pseudo_id IN (FROM owned)) AS erased
    FROM web_events
)
SELECT table_suffix, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
    rows_before - rows_erased AS rows_after
FROM marked
GROUP BY table_suffix
