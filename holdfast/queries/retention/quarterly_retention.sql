SELECT
    cohort,
    months_since_signup,
    cohort_size,
    count(DISTINCT customer_id) FILTER (is_active) AS active_customers,
    active_customers / cohort_size AS retention_rate
FROM (
    SELECT customer_id, year(signup_date) || '-Q' || quarter(signup_date) AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM stg_customers
)
JOIN fact_customer_month USING (customer_id)
WHERE months_since_signup BETWEEN 0 AND 12
GROUP BY cohort, months_since_signup, cohort_size
