WITH split AS (SELECT * EXCLUDE (path), string_split(path, '>') AS channels FROM @conversion_journeys),
collapsed AS (
    SELECT *, [channel FOR channel, place IN channels IF place = 1 OR channel <> channels[place - 1]] AS runs
    FROM split
)
SELECT
    array_to_string(runs, '>') AS path, len(runs)::INT AS steps,
    count(*) AS journeys, count(DISTINCT visitor) AS visitors, count(*) FILTER (converted) AS conversions,
    conversions / journeys AS conversion_rate, sum(revenue) AS revenue,
    avg(date_diff('microsecond', started_at, ended_at) / 3600e6) FILTER (converted) AS avg_hours
FROM collapsed
GROUP BY runs
