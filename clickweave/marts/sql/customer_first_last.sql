SELECT
    customer_id, device_first, device_last, os_last, browser_last, channel_grouping_first, channel_grouping_last
FROM @customer_profiles
