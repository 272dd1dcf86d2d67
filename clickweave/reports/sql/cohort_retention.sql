WITH weeks AS (SELECT *, date_trunc('week', session_start_at)::DATE AS week FROM @attributed_sessions),
placed AS (SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week FROM weeks),
grid AS (
    SELECT cohort_week, unnest(range(((SELECT max(week) FROM weeks) - cohort_week) // 7 + 1))::INT AS week_number
    FROM (SELECT DISTINCT cohort_week FROM placed)
)
SELECT
    cohort_week, week_number,
    count(DISTINCT customer_id) AS cohort_size,
    count(DISTINCT customer_id) FILTER (week = cohort_week + 7 * week_number) AS active_customers,
    count(DISTINCT customer_id) FILTER (week = cohort_week + 7 * week_number AND transactions > 0) AS buyers,
    active_customers / cohort_size AS retention,
    coalesce(sum(transaction_value) FILTER (week <= cohort_week + 7 * week_number), 0) / cohort_size
        AS revenue_per_customer
FROM grid
JOIN placed USING (cohort_week)
GROUP BY cohort_week, week_number
