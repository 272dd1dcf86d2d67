WITH staged AS (SELECT * FROM @timely_live_events)
SELECT fpc_id, started_at, ended_at, events, purchases FROM @visit_rules
