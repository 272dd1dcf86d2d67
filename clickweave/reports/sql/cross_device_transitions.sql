WITH attributed AS (SELECT * FROM @attributed_sessions)
SELECT
    a.device AS from_device, b.device AS to_device, a.fpc_id = b.fpc_id AS same_fpc,
    count(*) AS transitions,
    count(DISTINCT a.customer_id) AS customers,
    count(*) FILTER (b.transactions > 0) AS converting,
    coalesce(sum(b.transaction_value), 0) AS revenue,
    avg(date_diff('microsecond', a.session_start_at, b.session_start_at) / 3600e6) AS avg_gap_hours
FROM attributed a
JOIN attributed b ON a.customer_id = b.customer_id AND a.session_number + 1 = b.session_number
GROUP BY ALL
