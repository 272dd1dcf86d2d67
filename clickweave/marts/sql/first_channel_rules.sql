-- The first usable channel tags per session of relation staged.
WITH hits AS (
    SELECT fpc_id, session_id, event_timestamp,
        event_name IN ('page_view', 'user_engagement', 'scroll') AND ignore_referrer IS NULL AS has_candidate,
        CASE WHEN has_candidate THEN lower(source) END AS source,
        CASE WHEN has_candidate THEN lower(medium) END AS medium,
        CASE WHEN has_candidate THEN lower(campaign) END AS campaign
    FROM staged
)
SELECT fpc_id, session_id, source, medium, campaign, has_candidate
FROM hits
QUALIFY 1 = row_number() OVER (
    PARTITION BY fpc_id, session_id
    ORDER BY has_candidate DESC, event_timestamp, source NULLS FIRST, medium NULLS FIRST, campaign NULLS FIRST)
