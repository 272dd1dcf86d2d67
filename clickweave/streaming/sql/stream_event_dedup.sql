WITH in_time AS (
    SELECT DISTINCT * EXCLUDE (arrived_at)
    FROM live_events
    WHERE epoch_us(arrived_at) - event_timestamp <= 72 * 3600000000
)
SELECT user_pseudo_id, user_id, event_timestamp, event_name FROM in_time
