WITH counts AS (
    SELECT session_channel_grouping AS channel, session_start_at::DATE AS date, count(*) AS n
    FROM @session_facts
    GROUP BY ALL
),
calendar AS (
    SELECT channel, DATE '2021-01-01' + unnest(range(120))::INT AS date FROM (SELECT DISTINCT channel FROM counts)
),
compared AS (
    SELECT channel, date, coalesce(n, 0) AS sessions,
        avg(coalesce(n, 0)) OVER baseline AS baseline_mean,
        stddev_samp(coalesce(n, 0)) OVER baseline AS baseline_sd
    FROM calendar
    LEFT JOIN counts USING (channel, date)
    WINDOW baseline AS (PARTITION BY channel ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *,
    CASE
        WHEN abs(sessions - baseline_mean) <= 3 * baseline_sd + 1e-9 THEN 'normal'
        WHEN sessions > baseline_mean THEN 'high'
        ELSE 'low'
    END AS flag
FROM compared
WHERE date >= DATE '2021-01-29'
