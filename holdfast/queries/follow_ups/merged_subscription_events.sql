-- The raw events after all follow-ups.
SELECT * FROM subscription_events ANTI JOIN event_records USING (event_id) UNION ALL SELECT * FROM event_records
