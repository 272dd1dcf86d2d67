-- The profile of each customer of relation attributed, on the day that relation clock holds.
WITH aged AS (
    SELECT *, (SELECT today FROM clock) - session_start_at::DATE AS age,
        count(*) OVER (PARTITION BY customer_id, device) AS device_uses,
        count(*) OVER (PARTITION BY customer_id, os) AS os_uses,
        count(*) OVER (PARTITION BY customer_id, browser) AS browser_uses,
        count(*) OVER (PARTITION BY customer_id) - session_number AS later_sessions
    FROM attributed
),
measures AS (
    SELECT
        customer_id,
        min(user_first_touch_at) AS user_first_touch_at,
        min(session_start_at) AS first_session_at,
        max(session_start_at) AS last_session_at,
        max(session_start_at) FILTER (transactions > 0) AS last_transaction_at,
        count(session_id) AS sessions,
        count(*) FILTER (age BETWEEN 0 AND 7) AS sessions_1d_7d,
        count(*) FILTER (age BETWEEN 8 AND 30) AS sessions_7d_30d,
        count(*) FILTER (age BETWEEN 31 AND 90) AS sessions_30d_90d,
        count(*) FILTER (session_engaged = 1) AS sessions_engaged,
        sum(session_engagement_time) / nullif(sessions_engaged, 0) AS engagement_time_avg,
        max(newsletter_subscription) AS newsletter_subscription,
        max(session_start_at) FILTER (aged.newsletter_subscription = 1) AS newsletter_subscription_at,
        sum(transactions)::BIGINT AS total_transactions,
        coalesce(sum(transaction_value), 0) AS total_transaction_value,
        count(DISTINCT device) AS devices,
        count(DISTINCT session_channel_grouping) AS channels,
        min(age) AS days_since_last_session,
        min(age) FILTER (transactions > 0) AS days_since_last_transaction,
        arg_min(device, session_number) AS device_first,
        arg_max(device, session_number) AS device_last,
        first(device ORDER BY device_uses DESC, device NULLS LAST) AS device_most_freq,
        arg_max(os, session_number) AS os_last,
        first(os ORDER BY os_uses DESC, os NULLS LAST) AS os_most_freq,
        arg_max(browser, session_number) AS browser_last,
        first(browser ORDER BY browser_uses DESC, browser NULLS LAST) AS browser_most_freq,
        max(COLUMNS(['user_source', 'user_medium', 'user_campaign', 'user_channel_grouping'])),
        arg_min(session_channel_grouping, session_number) AS channel_grouping_first,
        arg_max(session_channel_grouping, session_number) AS channel_grouping_last
    FROM aged
    GROUP BY customer_id
),
entries AS (
    SELECT customer_id, unnest(item_interactions, recursive := true) FROM aged WHERE later_sessions < 200
),
item_views AS (SELECT * FROM entries WHERE event_name = 'view_item'),
scores AS (
    SELECT customer_id, 'last' AS ranking, item_id AS value, max(event_timestamp) AS score
    FROM item_views GROUP BY ALL
    UNION ALL SELECT customer_id, 'most', item_id, count(*) FROM item_views GROUP BY ALL
    UNION ALL SELECT customer_id, 'categories', item_category, count(*) FROM item_views GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, ranking ORDER BY score DESC, value NULLS LAST) AS place
    FROM scores
    QUALIFY place <= 5
),
lists AS (
    SELECT customer_id,
        string_agg(value, '|' ORDER BY place) FILTER (ranking = 'last') AS last_items,
        string_agg(value, '|' ORDER BY place) FILTER (ranking = 'most') AS most_items,
        string_agg(value, '|' ORDER BY place) FILTER (ranking = 'categories') AS categories
    FROM placed
    GROUP BY customer_id
)
SELECT
    measures.*,
    coalesce(last_items, '') AS last_viewed_items,
    coalesce(most_items, '') AS most_viewed_items,
    coalesce(categories, '') AS most_viewed_categories
FROM measures
LEFT JOIN lists USING (customer_id)
