SELECT * FROM merged_subscription_events
