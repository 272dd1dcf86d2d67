WITH facts AS (SELECT * FROM @session_facts),
actions AS (
    SELECT customer_id[1].id AS customer_id,
        CASE
            WHEN min(session_start_at) >= DATE '2021-04-01' THEN 'inserted'
            WHEN max(session_start_at) >= DATE '2021-04-01' THEN 'updated'
            ELSE 'kept'
        END AS merge_action
    FROM facts
    GROUP BY 1
)
SELECT * FROM @identity_rules JOIN actions USING (customer_id)
