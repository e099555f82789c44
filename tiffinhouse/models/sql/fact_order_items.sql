SELECT * EXCLUDE (line_loaded_at, order_loaded_at) FROM (${line_versions})
