WITH rebuilt AS (
    WITH staged AS (FROM @all_staged_events WHERE table_suffix BETWEEN '20210314' AND '20210316')
    SELECT * EXCLUDE (session_channel) FROM @session_rules WHERE session_start_at::DATE = DATE '2021-03-15'
),
facts AS (
    SELECT * FROM rebuilt
    UNION ALL
    SELECT * FROM @session_facts WHERE session_start_at::DATE NOT IN (SELECT session_start_at::DATE FROM rebuilt)
)
SELECT * FROM @channel_performance_rules
