WITH marked AS (
    SELECT *, table_suffix > min(table_suffix) OVER (PARTITION BY session_id) AS outside
    FROM @staged_events
    WHERE session_id IS NOT NULL
)
SELECT
    session_id,
    min(table_suffix) AS first_shard,
    max(table_suffix) AS last_shard,
    count(DISTINCT table_suffix) AS shards,
    min(event_time) AS session_start_at,
    max(event_time) AS session_end_at,
    count(*) AS events,
    count(*) FILTER (outside) AS events_outside,
    count(*) FILTER (outside AND event_name = 'purchase') AS purchases_outside,
    session_start_at::DATE <> session_end_at::DATE AS crosses_midnight
FROM marked
GROUP BY session_id
HAVING shards > 1
