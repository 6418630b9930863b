-- The accepted follow-up records of customers.
SELECT
    fields[1] AS customer_id, fields[2] AS signup_date, fields[3] AS initial_plan, fields[4] AS acquisition_channel,
    fields[5] AS industry, try_cast(fields[6] AS INT) AS company_size_employees, exported_at, file_name, line_no
FROM validated_lines
WHERE status = 'accepted' AND export_kind = 'crm_customers'
