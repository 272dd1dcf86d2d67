-- Sessions with their visitor, their place among the visitor's sessions, and their journey.
WITH facts AS (SELECT * FROM @session_facts),
named AS (
    SELECT facts.*, session_channel_grouping AS channel, transactions > 0 AS converts,
        coalesce('c:' || owners.customer_id, 'd:' || fpc_id) AS visitor
    FROM facts
    LEFT JOIN @device_owner_rules owners USING (fpc_id)
    WHERE session_id IS NOT NULL
)
SELECT *, row_number() OVER in_time AS place,
    1 + count(*) FILTER (converts) OVER in_time - converts::INT AS journey_number
FROM named
WINDOW in_time AS (PARTITION BY visitor ORDER BY session_start_at, session_id)
