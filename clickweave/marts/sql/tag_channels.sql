WITH tagged AS (
    SELECT lower(source) AS source, lower(medium) AS medium, lower(campaign) AS campaign, count(*) AS events
    FROM @staged_events
    GROUP BY ALL
)
SELECT source, medium, campaign, channel, events FROM @channel_rules
