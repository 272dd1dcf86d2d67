WITH checks AS (
    SELECT
        TIMESTAMP '2021-05-01' + to_hours(unnest([-1, 0, 1, 6, 7])) AS checked_at,
        (SELECT max(try_strptime(table_suffix, '%Y%m%d')) FROM web_events
         WHERE regexp_full_match(table_suffix, '[0-9]{8}')) AS max_loaded_at
)
SELECT *,
    date_diff('microsecond', max_loaded_at, checked_at) / 3600e6 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 30 THEN 'warn' ELSE 'error' END AS status
FROM checks
