SELECT * FROM @staged_events UNION ALL SELECT * FROM @staged_late_events
