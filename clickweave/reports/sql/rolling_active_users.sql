WITH activity AS (
    SELECT 'device' AS level, fpc_id AS who, session_start_at::DATE AS day FROM @session_facts
    UNION SELECT 'customer', customer_id, session_start_at::DATE FROM @attributed_sessions
),
dated AS (SELECT *, min(day) OVER (PARTITION BY level, who) AS first_day FROM activity),
calendar AS (
    SELECT level, DATE '2021-01-01' + unnest(range(120))::INT AS date
    FROM (VALUES ('device'), ('customer')) levels(level)
)
SELECT
    calendar.level, date,
    count(DISTINCT who) FILTER (day = date) AS active_1d,
    count(DISTINCT who) FILTER (day > date - 7) AS active_7d,
    count(DISTINCT who) AS active_28d,
    count(DISTINCT who) FILTER (first_day = date) AS new_users
FROM calendar
LEFT JOIN dated ON dated.level = calendar.level AND day BETWEEN date - 27 AND date
GROUP BY ALL
