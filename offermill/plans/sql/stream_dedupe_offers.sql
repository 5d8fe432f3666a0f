SELECT DISTINCT * EXCLUDE (message_id) FROM {filter_normal} WHERE timestamp IS NOT NULL
