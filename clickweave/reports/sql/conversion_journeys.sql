SELECT
    visitor, journey_number, bool_or(converts) AS converted, count(*) AS touches,
    string_agg(channel, '>' ORDER BY place) AS path,
    min(session_start_at) AS started_at, max(session_start_at) AS ended_at,
    coalesce(max(transaction_value) FILTER (converts), 0) AS revenue
FROM @visitor_touches
GROUP BY visitor, journey_number
