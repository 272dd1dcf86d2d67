-- The newest 100 item interactions per session of relation staged.
WITH interactions AS (
    SELECT fpc_id, session_id, event_timestamp, event_name,
        items[1].item_id AS item_id, items[1].item_category AS item_category
    FROM staged
    WHERE event_name IN ('view_item', 'add_to_cart')
)
SELECT
    fpc_id, session_id,
    row_number() OVER (
        PARTITION BY fpc_id, session_id
        ORDER BY event_timestamp DESC, event_name DESC, item_id DESC NULLS LAST, item_category DESC NULLS LAST
    )::INT AS position,
    event_timestamp, event_name, item_id, item_category
FROM interactions
QUALIFY position <= 100
