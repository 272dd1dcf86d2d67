-- Relation stored after one incremental run with the today and look_back (0 or 1) of relation run.
WITH bounds AS (SELECT *, (SELECT max(session_start_at)::DATE FROM stored) AS newest FROM run),
staged AS (
    SELECT events.*
    FROM events, bounds
    WHERE newest IS NULL AND table_suffix <= strftime(today - look_back, '%Y%m%d')
        OR table_suffix BETWEEN strftime(newest - look_back, '%Y%m%d') AND strftime(today - 1, '%Y%m%d')
),
fresh AS (
    SELECT grouped.*
    FROM @session_rules grouped, bounds
    WHERE look_back = 0 OR newest IS NULL OR session_start_at >= newest
)
SELECT * FROM fresh
UNION ALL SELECT * FROM stored WHERE session_start_at::DATE NOT IN (SELECT session_start_at::DATE FROM fresh)
