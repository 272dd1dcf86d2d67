WITH old_build AS (
    WITH staged AS (SELECT * FROM @staged_events WHERE table_suffix <= '20210424'),
    facts AS (SELECT * FROM @session_rules),
    attributed AS (SELECT * FROM @attribution_rules),
    clock AS (SELECT DATE '2021-04-24' AS today)
    SELECT * FROM @profile_rules
),
new_build AS (SELECT * FROM @customer_profiles),
cells AS (
    SELECT customer_id, unnest(json_keys(to_json(n))) AS name, to_json(o) ->> name AS was, to_json(n) ->> name AS now
    FROM old_build o
    JOIN new_build n USING (customer_id)
),
updates AS (
    SELECT customer_id, list(name ORDER BY name) AS names
    FROM cells
    WHERE name NOT LIKE 'days_since%' AND CASE
        WHEN name IN ('engagement_time_avg', 'total_transaction_value') AND was IS NOT NULL AND now IS NOT NULL
            THEN abs(was::DOUBLE - now::DOUBLE) > 1e-9 * greatest(abs(was::DOUBLE), abs(now::DOUBLE))
        ELSE was IS DISTINCT FROM now
    END
    GROUP BY customer_id
)
SELECT customer_id,
    CASE WHEN o.sessions IS NULL THEN 'insert' WHEN n.sessions IS NULL THEN 'delete' ELSE 'update' END AS change,
    coalesce(names, []) AS changed_columns,
    o.sessions AS old_sessions, n.sessions AS new_sessions,
    o.total_transaction_value AS old_value, n.total_transaction_value AS new_value
FROM old_build o
FULL JOIN new_build n USING (customer_id)
LEFT JOIN updates USING (customer_id)
WHERE change <> 'update' OR names IS NOT NULL
