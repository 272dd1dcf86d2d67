WITH signed_in AS (
    SELECT fpc_id, customer_id[1].id AS customer, session_start_at,
        row_number() OVER (PARTITION BY fpc_id ORDER BY session_start_at, session_id) AS place
    FROM @session_facts
    WHERE session_id IS NOT NULL AND len(customer_id) > 0
),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY fpc_id, customer ORDER BY place) AS run FROM signed_in)
SELECT
    fpc_id, row_number() OVER in_time AS period_number, customer AS customer_id,
    min(session_start_at) AS valid_from, lead(min(session_start_at)) OVER in_time AS valid_to, count(*) AS sessions
FROM runs
GROUP BY fpc_id, customer, run
WINDOW in_time AS (PARTITION BY fpc_id ORDER BY min(place))
