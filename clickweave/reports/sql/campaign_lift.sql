WITH sales AS (SELECT DISTINCT * FROM market_sales WHERE revenue_cents IS NOT NULL),
costs AS (SELECT DISTINCT * FROM market_spend),
pairs AS (
    SELECT withheld_campaign_id AS campaign_id,
        sum(twin.revenue_cents - own.revenue_cents) AS cents,
        sum(coalesce(twin_cost.cost_micros, 0) - coalesce(own_cost.cost_micros, 0)) AS micros
    FROM ad_markets m
    JOIN sales own ON own.market_id = m.market_id
    JOIN sales twin ON twin.market_id = m.twin_id AND twin.sales_date = own.sales_date
    LEFT JOIN costs own_cost ON own_cost.market_id = m.market_id AND own_cost.spend_date = own.sales_date
        AND own_cost.campaign_id = withheld_campaign_id
    LEFT JOIN costs twin_cost ON twin_cost.market_id = m.twin_id AND twin_cost.spend_date = own.sales_date
        AND twin_cost.campaign_id = withheld_campaign_id
    WHERE withheld_campaign_id IS NOT NULL
    GROUP BY m.market_id, withheld_campaign_id
),
totals AS (
    SELECT campaign_id, count(*) AS pairs, sum(micros) / 1e6 AS spend, sum(cents) / 100 AS incremental_revenue,
        CASE WHEN spend > 0 THEN incremental_revenue / spend END AS return_on_spend
    FROM pairs
    GROUP BY campaign_id
)
SELECT totals.*,
    sqrt(sum((cents / 100 - return_on_spend * micros / 1e6) ** 2) * count(*) / nullif(count(*) - 1, 0)) / max(spend)
        AS standard_error
FROM totals
JOIN pairs USING (campaign_id)
GROUP BY ALL
