WITH clicks AS (SELECT DISTINCT *, make_timestamp(epoch_us(clicked_at))::DATE AS click_date FROM ad_clicks),
spent AS (
    SELECT campaign_id, click_date, count(*) AS clicks, coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
    FROM clicks
    GROUP BY ALL
),
earned AS (
    SELECT campaign_id, click_date,
        count(DISTINCT s.gclid[1].id) AS clicks_landed, count(session_id) AS sessions,
        coalesce(sum(transactions), 0)::BIGINT AS transactions, coalesce(sum(transaction_value), 0) AS revenue
    FROM clicks c
    LEFT JOIN (FROM @session_facts WHERE session_id IS NOT NULL) s ON s.gclid[1].id = c.gclid
    GROUP BY ALL
)
SELECT *, revenue / nullif(cost_micros / 1e6, 0) AS return_on_spend
FROM spent
JOIN earned USING (campaign_id, click_date)
