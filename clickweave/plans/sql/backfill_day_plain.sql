WITH original AS (SELECT *, session_start_at::DATE AS day FROM @session_facts),
rebuilt AS (
    WITH staged AS (FROM @all_staged_events WHERE table_suffix = '20210315')
    SELECT * EXCLUDE (session_channel), session_start_at::DATE AS day FROM @session_rules
),
grouped AS (FROM rebuilt UNION ALL FROM original WHERE day NOT IN (SELECT day FROM rebuilt)),
facts AS (FROM grouped WHERE day = DATE '2021-03-15' UNION ALL FROM original WHERE day <> DATE '2021-03-15')
SELECT * FROM @inventory_rules
