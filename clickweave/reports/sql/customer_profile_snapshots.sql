WITH mondays AS (SELECT DATE '2021-01-04' + 7 * unnest(range(17))::INT AS snapshot_date),
seen AS (
    SELECT *, snapshot_date - session_start_at::DATE AS age
    FROM mondays
    JOIN @attributed_sessions ON session_start_at < snapshot_date
)
SELECT
    snapshot_date, customer_id, count(session_id) AS sessions,
    sum(transactions)::BIGINT AS total_transactions,
    coalesce(sum(transaction_value), 0) AS total_transaction_value,
    count(*) FILTER (age <= 7) AS sessions_1d_7d,
    count(*) FILTER (age BETWEEN 8 AND 30) AS sessions_7d_30d,
    count(*) FILTER (age BETWEEN 31 AND 90) AS sessions_30d_90d,
    min(age) AS days_since_last_session,
    min(age) FILTER (transactions > 0) AS days_since_last_transaction,
    arg_max(session_channel_grouping, session_number) AS channel_grouping_last
FROM seen
GROUP BY ALL
