WITH attributed AS (SELECT * FROM @attributed_sessions),
subscribing AS (
    SELECT * FROM attributed WHERE newsletter_subscription >= 1
    QUALIFY session_number = min(session_number) OVER (PARTITION BY customer_id)
),
related AS (
    SELECT customer_id, date_trunc('month', s.session_start_at)::DATE AS month,
        s.session_channel_grouping AS channel, a.transactions > 0 AS bought, a.transaction_value,
        a.session_number <= s.session_number AS earlier,
        NOT earlier AND a.session_start_at <= s.session_start_at + INTERVAL 30 DAY AS follows
    FROM subscribing s
    JOIN attributed a USING (customer_id)
)
SELECT
    month, channel,
    count(DISTINCT customer_id) AS subscribers,
    count(DISTINCT customer_id) FILTER (earlier AND bought) AS prior_buyers,
    count(DISTINCT customer_id) FILTER (follows) AS returned,
    count(DISTINCT customer_id) FILTER (follows AND bought) AS later_buyers,
    coalesce(sum(transaction_value) FILTER (follows), 0) AS later_revenue
FROM related
GROUP BY ALL
