-- Each distinct follow-up line with its fields and status.
WITH layouts(export_kind, header, integers) AS (VALUES
    ('crm_customers',
        'customer_id,signup_date,initial_plan,acquisition_channel,industry,company_size_employees', [6]),
    ('subscription_events', 'event_id,customer_id,event_date,event_type,plan_from,plan_to,cancellation_reason', []),
    ('usage_events', 'customer_id,usage_month,monthly_logins,active_users,support_tickets', [3, 4, 5])
),
split_lines AS (
    SELECT DISTINCT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS pieces
    FROM export_lines
),
unquoted AS (
    SELECT *, [nullif(if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN pieces] AS fields
    FROM split_lines
)
SELECT l.*, CASE
    WHEN h.file_name IS NULL THEN 'bad_header'
    WHEN l.line_no = 1 THEN 'header'
    WHEN array_to_string(l.pieces, ',') <> l.line_text THEN 'bad_quotes'
    WHEN len(l.fields) <> len(split(header, ',')) THEN 'bad_field_count'
    WHEN list_bool_or([
        v IS NOT NULL AND (NOT regexp_full_match(v, '-?[0-9]+') OR try_cast(v AS INT) IS NULL)
        FOR v IN list_select(l.fields, integers)
    ]) THEN 'bad_integer'
    WHEN l.fields[1] IS NULL THEN 'no_key'
    ELSE 'accepted'
END AS status
FROM unquoted AS l
LEFT JOIN layouts USING (export_kind)
LEFT JOIN split_lines AS h ON h.file_name = l.file_name AND h.line_no = 1 AND h.line_text = header
