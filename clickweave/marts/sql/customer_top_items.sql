SELECT customer_id, last_viewed_items, most_viewed_items, most_viewed_categories FROM @customer_profiles
