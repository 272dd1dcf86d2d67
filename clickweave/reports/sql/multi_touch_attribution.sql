WITH placed AS (
    SELECT visitor, journey_number, channel,
        place = min(place) OVER journey AS is_first, converts AS is_last,
        count(*) OVER journey AS touches,
        count(DISTINCT channel) OVER journey AS channels,
        count(*) OVER (PARTITION BY visitor, journey_number, channel) AS channel_touches,
        pow(0.5, date_diff('microsecond', session_start_at, max(session_start_at) OVER journey) / 86400e6 / 7)
            AS weight,
        coalesce(max(transaction_value) FILTER (converts) OVER journey, 0) AS value
    FROM @visitor_touches
    WINDOW journey AS (PARTITION BY visitor, journey_number)
    QUALIFY bool_or(converts) OVER journey
),
credited AS (
    SELECT channel, value,
        unnest(['first', 'last', 'linear', 'position', 'time_decay', 'equal_channel']) AS model,
        unnest([
            is_first::DOUBLE, is_last::DOUBLE, 1 / touches,
            CASE WHEN touches < 3 THEN 1 / touches WHEN is_first OR is_last THEN 0.4 ELSE 0.2 / (touches - 2) END,
            weight / all_weight, 1 / channels / channel_touches]) AS credit
    FROM (SELECT *, sum(weight) OVER (PARTITION BY visitor, journey_number) AS all_weight FROM placed)
)
SELECT model, channel, sum(credit) AS conversions, sum(credit * value) AS revenue FROM credited GROUP BY ALL
