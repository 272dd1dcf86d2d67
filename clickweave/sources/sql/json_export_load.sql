WITH objects AS (
    SELECT line_id, file_name,
        CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS object
    FROM export_lines
),
judged AS (
    SELECT *,
        CASE
            WHEN object IS NULL THEN 'malformed'
            WHEN json_type(object, '$.event_timestamp') IN ('BIGINT', 'UBIGINT')
                AND (object ->> '$.event_name') IS NOT NULL
                AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'],
                    [json_type(object, '$.user_first_touch_timestamp')]
                    || json_type(object, '$.event_params[*].value.int_value')
                    || json_type(object, '$.items[*].quantity'))
                AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                    [json_type(object, '$.ecommerce.purchase_revenue')]
                    || json_type(object, '$.event_params[*].value.double_value')
                    || json_type(object, '$.items[*].price'))
                AND list_has_all(['NULL', 'ARRAY'], json_type(object, ['$.event_params', '$.items']))
                AND list_has_all(['NULL', 'OBJECT'],
                    json_type(object, ['$.traffic_source', '$.device', '$.device.web_info', '$.geo', '$.ecommerce'])
                    || json_type(object, '$.event_params[*]')
                    || json_type(object, '$.event_params[*].value')
                    || json_type(object, '$.items[*]'))
                AND NOT list_has_any(['OBJECT', 'ARRAY'],
                    json_type(object, ['$.user_pseudo_id', '$.user_id', '$.event_name', '$.traffic_source.source',
                        '$.traffic_source.medium', '$.traffic_source.name', '$.device.category',
                        '$.device.operating_system', '$.device.web_info.browser', '$.geo.country', '$.geo.city',
                        '$.ecommerce.transaction_id'])
                    || json_type(object, '$.event_params[*].key')
                    || json_type(object, '$.event_params[*].value.string_value')
                    || json_type(object, '$.items[*].item_id')
                    || json_type(object, '$.items[*].item_category'))
                THEN 'loaded'
            ELSE 'invalid'
        END AS status,
        CASE WHEN status = 'loaded' THEN object END AS event
    FROM objects
)
SELECT
    line_id,
    nullif(regexp_extract(file_name, '^events_([0-9]{8})', 1), '') AS table_suffix,
    status,
    (event ->> '$.event_timestamp')::BIGINT AS event_timestamp,
    event ->> '$.event_name' AS event_name,
    event ->> '$.user_pseudo_id' AS user_pseudo_id,
    event ->> '$.geo.country' AS country,
    (event ->> '$.ecommerce.purchase_revenue')::DOUBLE AS purchase_revenue,
    CASE WHEN status = 'loaded' THEN coalesce(json_array_length(event, '$.event_params'), 0)::INT END AS param_count,
    CASE WHEN status = 'loaded' THEN coalesce(json_array_length(event, '$.items'), 0)::INT END AS item_count
FROM judged
