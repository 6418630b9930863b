-- The raw usage rows and all follow-up readings.
SELECT * FROM usage_events
UNION ALL
SELECT fields[1], fields[2], try_cast(fields[3] AS INT), try_cast(fields[4] AS INT), try_cast(fields[5] AS INT)
FROM validated_lines
WHERE status = 'accepted' AND export_kind = 'usage_events'
