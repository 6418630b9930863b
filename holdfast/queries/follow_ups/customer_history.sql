WITH states AS (
    SELECT *, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS exported_at FROM crm_customers
    UNION ALL (
        SELECT DISTINCT ON (customer_id, exported_at) * EXCLUDE (file_name, line_no) FROM customer_records
        WHERE exported_at > TIMESTAMPTZ '2025-07-01 00:00:00+00'
        ORDER BY file_name DESC, line_no DESC
    )
),
changed AS (
    SELECT customer_id, exported_at, {
        signup_date: if(
            regexp_full_match(trim(signup_date), '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d?-[A-Za-z]{3}-\d{4}'),
            try_strptime(trim(signup_date), ['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y'])::DATE,
            NULL
        ),
        initial_plan: trim(initial_plan),
        acquisition_channel: trim(acquisition_channel),
        industry: trim(industry),
        company_size_employees: company_size_employees
    } AS attributes
    FROM states
    QUALIFY attributes IS DISTINCT FROM (lag(attributes) OVER (PARTITION BY customer_id ORDER BY exported_at))
)
SELECT
    customer_id,
    (row_number() OVER in_time)::INT AS version,
    attributes.*,
    exported_at AS valid_from,
    lead(exported_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changed
WINDOW in_time AS (PARTITION BY customer_id ORDER BY exported_at)
