SELECT * FROM merged_usage_events
