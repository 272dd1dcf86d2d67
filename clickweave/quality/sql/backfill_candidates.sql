WITH stored AS (SELECT *, session_start_at::DATE AS date FROM @session_facts),
complete AS (
    WITH staged AS (SELECT * FROM @all_staged_events)
    SELECT *, session_start_at::DATE AS date FROM @session_rules
),
late AS (SELECT fpc_id, session_id, count(*) AS events FROM @staged_late_events GROUP BY ALL),
versions AS (SELECT *, -1 AS sign FROM stored UNION ALL BY NAME SELECT *, 1 AS sign FROM complete)
SELECT
    date,
    coalesce(sum(events) FILTER (sign = 1), 0)::BIGINT AS late_events,
    count(DISTINCT (v.fpc_id, v.session_id)) FILTER (events > 0) AS touched_sessions,
    sum(sign)::BIGINT AS session_change,
    sum(sign * transactions)::BIGINT AS transaction_change,
    coalesce(sum(sign * transaction_value) FILTER (events > 0), 0) AS revenue_change
FROM versions v
LEFT JOIN late ON v.fpc_id IS NOT DISTINCT FROM late.fpc_id AND v.session_id IS NOT DISTINCT FROM late.session_id
GROUP BY date
HAVING touched_sessions > 0
