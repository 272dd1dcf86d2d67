-- The rows of relation raw_events with their ids and looked-up parameters, without staff traffic.
WITH keyed AS (
    SELECT *, [entry.key FOR entry IN event_params] AS param_keys FROM raw_events
),
looked_up AS (
    SELECT
        * EXCLUDE (param_keys),
        event_params[list_position(param_keys, 'ga_session_id')].value.int_value AS logged_session,
        event_params[list_position(param_keys, 'traffic_type')].value.string_value AS logged_traffic_type,
        event_params[list_position(param_keys, 'source')].value.string_value AS source,
        event_params[list_position(param_keys, 'medium')].value.string_value AS medium,
        event_params[list_position(param_keys, 'campaign')].value.string_value AS campaign,
        event_params[list_position(param_keys, 'session_engaged')].value.string_value AS session_engaged,
        event_params[list_position(param_keys, 'gclid')].value.string_value AS logged_gclid,
        event_params[list_position(param_keys, 'page_location')].value.string_value AS page_location,
        event_params[list_position(param_keys, 'engagement_time_msec')].value.int_value AS engagement_time_msec,
        event_params[list_position(param_keys, 'entrances')].value.int_value AS entrances,
        event_params[list_position(param_keys, 'ignore_referrer')].value.int_value AS ignore_referrer
    FROM keyed
)
SELECT
    *,
    user_pseudo_id AS fpc_id,
    user_pseudo_id || '.' || logged_session AS session_id,
    coalesce(logged_traffic_type, 'production') AS traffic_type,
    make_timestamp(event_timestamp) AS event_time,
    CASE WHEN event_name = 'page_view' THEN logged_gclid END AS gclid,
    regexp_extract(page_location, '^[^?#]*') AS page
FROM looked_up
WHERE traffic_type <> 'development' AND traffic_type <> 'internal'
