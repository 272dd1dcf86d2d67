WITH delivered AS (SELECT * FROM @staged_events),
undelivered AS (
    WITH raw_events AS (
        SELECT DISTINCT * EXCLUDE (arrived_at)
        FROM live_events
        WHERE strftime(make_timestamp(event_timestamp) + INTERVAL 1 HOUR, '%Y%m%d')
            > (SELECT coalesce(max(table_suffix), '') FROM delivered)
    )
    SELECT * FROM @visitor_event_rules
),
staged AS (FROM delivered UNION ALL BY NAME FROM undelivered),
facts AS (SELECT * FROM @session_rules),
unsettled AS (
    SELECT DISTINCT [session_start_at::DATE::VARCHAR, session_source, session_medium, session_channel_grouping] AS key
    FROM facts f
    SEMI JOIN undelivered u
        ON f.fpc_id IS NOT DISTINCT FROM u.fpc_id AND f.session_id IS NOT DISTINCT FROM u.session_id
)
SELECT performance.*, key IS NOT NULL AS provisional
FROM @channel_performance_rules performance
LEFT JOIN unsettled
    ON key IS NOT DISTINCT FROM [date::VARCHAR, session_source, session_medium, session_channel_grouping]
