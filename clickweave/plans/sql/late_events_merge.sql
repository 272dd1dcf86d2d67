WITH staged AS (
    SELECT *, false AS late FROM @staged_events UNION ALL SELECT *, true FROM @staged_late_events
),
actions AS (
    SELECT fpc_id, session_id,
        CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'kept' END AS merge_action
    FROM staged
    GROUP BY fpc_id, session_id
)
SELECT a.*, session_start_at, session_channel_grouping, session_engagement_time, transactions, transaction_value
FROM actions a
JOIN @session_rules s ON a.fpc_id IS NOT DISTINCT FROM s.fpc_id AND a.session_id IS NOT DISTINCT FROM s.session_id
