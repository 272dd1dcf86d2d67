WITH RECURSIVE links AS (SELECT DISTINCT user_id, fpc_id FROM @staged_events WHERE user_id <> '' AND fpc_id <> ''),
private AS (SELECT * FROM links QUALIFY count(*) OVER (PARTITION BY fpc_id) <= 3),
reachable(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT reachable.user_id, b.user_id
    FROM reachable
    JOIN private a ON a.user_id = reachable.other
    JOIN private b ON b.fpc_id = a.fpc_id
),
homes AS (SELECT user_id, min(other) AS household_id FROM reachable GROUP BY user_id),
members AS (
    SELECT 'customer' AS node_type, user_id AS node_id, household_id FROM homes
    UNION SELECT 'device', fpc_id, household_id FROM private JOIN homes USING (user_id)
)
SELECT *,
    count(*) FILTER (node_type = 'customer') OVER (PARTITION BY household_id) AS customers,
    count(*) FILTER (node_type = 'device') OVER (PARTITION BY household_id) AS devices
FROM members
