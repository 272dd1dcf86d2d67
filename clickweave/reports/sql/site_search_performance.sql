WITH staged AS (
    SELECT *, [entry.value.string_value FOR entry IN event_params IF entry.key = 'search_term'][1] AS typed
    FROM @staged_events
    WHERE session_id IS NOT NULL
),
searched AS (
    SELECT session_id, lower(trim(typed, ' ')) AS search_term, count(*) AS searches, min(event_time) AS searched_at
    FROM staged
    WHERE trim(typed, ' ') <> ''
    GROUP BY ALL
),
followed AS (
    SELECT s.session_id, search_term, searches,
        bool_or(event_name = 'view_item') AS viewed, bool_or(event_name = 'purchase') AS bought
    FROM searched s JOIN staged e ON s.session_id = e.session_id AND event_time >= searched_at
    GROUP BY ALL
)
SELECT search_term, sum(searches)::BIGINT AS searches, count(*) AS sessions,
    count(*) FILTER (viewed) AS viewing_sessions, count(*) FILTER (bought) AS converting_sessions
FROM followed
GROUP BY search_term
