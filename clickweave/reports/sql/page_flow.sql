WITH views AS (
    SELECT DISTINCT session_id, event_timestamp, page
    FROM @staged_events
    WHERE event_name = 'page_view' AND session_id IS NOT NULL AND page IS NOT NULL
),
walks AS (SELECT session_id, list(page ORDER BY event_timestamp, page) AS pages FROM views GROUP BY session_id),
steps AS (SELECT session_id, unnest([NULL] || pages) AS from_page, unnest(pages || [NULL]) AS to_page FROM walks)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps
GROUP BY from_page, to_page
