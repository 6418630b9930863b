SELECT
    c.customer_id,
    d.parsed AS signup_date,
    c.signup_date AS signup_date_raw,
    trim(COLUMNS(['initial_plan', 'acquisition_channel', 'industry'])),
    c.company_size_employees
FROM crm_customers AS c
LEFT JOIN date_spellings AS d ON d.spelling = c.signup_date
