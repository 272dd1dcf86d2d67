WITH behind AS (
    WITH staged AS (FROM @staged_events WHERE table_suffix <= '20210420'), facts AS (FROM @session_rules)
    FROM @channel_performance_rules
),
fresh AS (
    WITH staged AS (FROM @all_staged_events), facts AS (FROM @session_rules)
    FROM @channel_performance_rules
    WHERE coalesce(date >= (SELECT max(date) - 1 FROM behind), true)
)
SELECT * FROM fresh UNION ALL SELECT * FROM behind WHERE date NOT IN (SELECT date FROM fresh)
