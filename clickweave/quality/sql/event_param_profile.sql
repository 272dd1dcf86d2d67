WITH numbered AS (
    SELECT row_number() OVER () AS event_number, count(*) OVER (PARTITION BY event_name) AS all_events,
        event_name, event_params
    FROM web_events
),
entries AS (SELECT * EXCLUDE (event_params), unnest(event_params, recursive := true) FROM numbered),
keyed AS (SELECT *, count(*) OVER (PARTITION BY event_number, key) AS copies FROM entries WHERE key IS NOT NULL)
SELECT
    event_name, key AS param_key,
    count(DISTINCT event_number) AS events,
    count(DISTINCT event_number) FILTER (copies > 1) AS repeated_events,
    events / max(all_events) AS coverage,
    count(string_value) AS string_values,
    count(int_value) AS int_values,
    count(double_value) AS double_values,
    count(DISTINCT string_value) AS distinct_strings,
    max(length(string_value))::INT AS max_length
FROM keyed
GROUP BY event_name, key
