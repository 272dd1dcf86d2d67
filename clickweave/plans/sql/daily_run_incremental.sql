-- With look-back no run changes a day before the newest stored one, so the later tables follow the first.
WITH rule AS (SELECT 1 AS look_back),
facts AS (SELECT * FROM @session_schedule_rules),
grouped AS (SELECT * FROM facts)
SELECT * FROM @inventory_rules
