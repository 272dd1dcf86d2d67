WITH touches AS (SELECT * FROM @visitor_touches),
credits AS (
    SELECT own.*,
        if(origin.session_start_at >= own.session_start_at - INTERVAL 90 DAY, origin.session_id, own.session_id)
            AS credited_session_id
    FROM touches own
    ASOF LEFT JOIN (FROM touches WHERE channel <> 'direct') origin
        ON own.visitor = origin.visitor AND own.place >= origin.place
)
SELECT
    credits.session_id, credits.channel AS session_channel, credited_session_id,
    credited.channel AS credited_channel, credited.session_campaign AS credited_campaign, credits.transactions
FROM credits
JOIN touches credited ON credited.session_id = credited_session_id
