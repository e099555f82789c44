SELECT * EXCLUDE (loaded_at) FROM (${order_versions})
