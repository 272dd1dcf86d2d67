WITH entries AS (
    SELECT event_name, unnest(items, recursive := true)
    FROM @staged_events
    WHERE event_name IN ('view_item_list', 'view_item', 'add_to_cart', 'purchase')
),
totals AS (
    SELECT
        item_id, product_catalog.item_category, item_name IS NOT NULL AS in_catalog,
        count(*) FILTER (event_name = 'view_item_list') AS impressions,
        count(*) FILTER (event_name = 'view_item') AS views,
        count(*) FILTER (event_name = 'add_to_cart') AS cart_adds,
        count(*) FILTER (event_name = 'purchase') AS purchases,
        coalesce(sum(coalesce(quantity, 1)) FILTER (event_name = 'purchase'), 0)::BIGINT AS units,
        coalesce(sum(price * coalesce(quantity, 1)) FILTER (event_name = 'purchase'), 0) AS revenue
    FROM entries
    FULL JOIN product_catalog USING (item_id)
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY item_category ORDER BY units DESC, views DESC, item_id)::INT AS category_rank
FROM totals
