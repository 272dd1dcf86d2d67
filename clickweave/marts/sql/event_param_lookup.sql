WITH events AS (
    SELECT *, [
        entry.key FOR entry IN event_params IF entry.key IN (
            'source', 'medium', 'campaign', 'session_engaged', 'gclid',
            'engagement_time_msec', 'entrances', 'ignore_referrer')
    ] AS used_keys
    FROM @staged_events
)
SELECT
    session_id, event_timestamp, event_name, source, medium, campaign, session_engaged, gclid,
    engagement_time_msec, entrances, ignore_referrer,
    coalesce(len(used_keys) > list_unique(used_keys), false) AS has_repeated_key
FROM events
