-- The sessions of relation staged, with the columns of both session tables.
WITH singles AS (
    SELECT
        fpc_id, session_id,
        min(event_time) AS session_start_at,
        max(CASE WHEN regexp_full_match(session_engaged, '\s*[+-]?[0-9]+\s*')
            THEN coalesce(try_cast(session_engaged AS BIGINT), 0) ELSE 0 END) AS session_engaged,
        max(engagement_time_msec) / 1000 AS session_engagement_time,
        make_timestamp(max(user_first_touch_timestamp)) AS user_first_touch_at,
        max(lower(traffic_source.source)) AS user_source,
        max(lower(traffic_source.medium)) AS user_medium,
        max(lower(traffic_source.name)) AS user_campaign,
        max(device.category) AS device,
        max(lower(device.operating_system)) AS os,
        max(lower(device.web_info.browser)) AS browser,
        max(lower(geo.country)) AS country,
        max(lower(geo.city)) AS city,
        count(*) FILTER (event_name = 'newsletter_subscribe') AS newsletter_subscription,
        count(*) FILTER (event_name = 'purchase') AS transactions,
        sum(ecommerce.purchase_revenue) AS transaction_value
    FROM staged
    GROUP BY fpc_id, session_id
),
acquired AS (
    WITH tagged AS (SELECT *, user_source AS source, user_medium AS medium, user_campaign AS campaign FROM singles)
    SELECT * FROM @channel_rules
),
first_hits AS (
    WITH tagged AS (SELECT * FROM @first_channel_rules)
    SELECT * FROM @channel_rules
),
ids AS (
    SELECT fpc_id, session_id,
        list({'timestamp': timestamp, 'id': id} ORDER BY position) FILTER (id_type = 'customer_id') AS customers,
        list({'timestamp': timestamp, 'id': id} ORDER BY position) FILTER (id_type = 'gclid') AS clicks,
        list({'timestamp': timestamp, 'id': id} ORDER BY position) FILTER (id_type = 'transaction_id') AS sales
    FROM @identifier_rules
    GROUP BY fpc_id, session_id
),
touched AS (
    SELECT fpc_id, session_id,
        list(struct_pack(event_timestamp, event_name, item_id, item_category) ORDER BY position) AS entries
    FROM @interaction_rules
    GROUP BY fpc_id, session_id
)
SELECT
    s.fpc_id, s.session_id,
    coalesce(i.customers, []) AS customer_id,
    coalesce(i.clicks, []) AS gclid,
    coalesce(i.sales, []) AS transaction_id,
    session_start_at, session_engaged, session_engagement_time, user_first_touch_at,
    user_source, user_medium, user_campaign, s.channel AS user_channel_grouping,
    device, os, browser, country, city,
    CASE WHEN h.has_candidate THEN {'source': h.source, 'medium': h.medium, 'campaign': h.campaign} END
        AS session_channel,
    h.source AS session_source, h.medium AS session_medium, h.campaign AS session_campaign,
    h.channel AS session_channel_grouping,
    newsletter_subscription, transactions, transaction_value,
    coalesce(t.entries, []) AS item_interactions
FROM acquired s
JOIN first_hits h ON s.fpc_id IS NOT DISTINCT FROM h.fpc_id AND s.session_id IS NOT DISTINCT FROM h.session_id
LEFT JOIN ids i ON s.fpc_id IS NOT DISTINCT FROM i.fpc_id AND s.session_id IS NOT DISTINCT FROM i.session_id
LEFT JOIN touched t ON s.fpc_id IS NOT DISTINCT FROM t.fpc_id AND s.session_id IS NOT DISTINCT FROM t.session_id
