SELECT customer_id, device_most_freq, os_most_freq, browser_most_freq FROM @customer_profiles
