-- The newest accepted follow-up record of each event.
SELECT DISTINCT ON (event_id)
    fields[1] AS event_id, fields[2] AS customer_id, fields[3] AS event_date, fields[4] AS event_type,
    fields[5] AS plan_from, fields[6] AS plan_to, fields[7] AS cancellation_reason
FROM validated_lines
WHERE status = 'accepted' AND export_kind = 'subscription_events'
ORDER BY exported_at DESC, file_name DESC, line_no DESC
