SELECT *, CASE
    WHEN event_id NOT IN (SELECT event_id FROM event_records) THEN 'stored'
    WHEN event_id IN (SELECT event_id FROM subscription_events) THEN 'replaced'
    ELSE 'inserted'
END AS origin
FROM merged_stg_subscription_events
