SELECT table_suffix, fpc_id, session_id, traffic_type, event_timestamp, event_name, user_id
FROM @staged_events
