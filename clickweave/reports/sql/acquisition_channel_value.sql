WITH attributed AS (SELECT * FROM @attributed_sessions),
acquired AS (
    SELECT customer_id, opening.session_channel_grouping AS channel,
        sum(early.transactions) AS purchases, coalesce(sum(early.transaction_value), 0) AS spent,
        min(date_diff('microsecond', opening.session_start_at, early.session_start_at) / 3600e6)
            FILTER (early.transactions > 0) AS hours_to_buy
    FROM attributed opening
    JOIN attributed early USING (customer_id)
    WHERE opening.session_number = 1 AND opening.session_start_at < DATE '2021-04-01'
        AND early.session_start_at < opening.session_start_at + INTERVAL 30 DAY
    GROUP BY ALL
)
SELECT
    channel, count(*) AS customers, count(*) FILTER (purchases >= 1) AS buyers,
    count(*) FILTER (purchases >= 2) AS repeat_buyers, sum(spent) AS revenue,
    revenue / customers AS revenue_per_customer, median(hours_to_buy) AS median_hours_to_buy
FROM acquired
GROUP BY channel
