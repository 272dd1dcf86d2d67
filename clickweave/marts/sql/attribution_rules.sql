-- The sessions of relation facts credited to the owner of their device, with all session columns.
SELECT
    facts.* REPLACE (owners.customer_id AS customer_id),
    len(facts.customer_id) > 0 AS signed_in,
    row_number() OVER (
        PARTITION BY owners.customer_id ORDER BY session_start_at, session_id NULLS FIRST, facts.fpc_id
    ) AS session_number
FROM facts
JOIN @device_owner_rules owners ON facts.fpc_id = owners.fpc_id
