WITH attributed AS (SELECT * FROM @attributed_sessions),
clock AS (SELECT DATE '2021-05-01' AS today)
SELECT * FROM @profile_rules
