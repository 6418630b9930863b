SELECT
    acquisition_channel,
    months_since_signup,
    cohort_size,
    count(DISTINCT customer_id) FILTER (is_active) AS active_customers,
    active_customers / cohort_size AS retention_rate
FROM (SELECT *, count(*) OVER (PARTITION BY acquisition_channel) AS cohort_size FROM stg_customers)
JOIN fact_customer_month USING (customer_id)
WHERE months_since_signup BETWEEN 0 AND 12
GROUP BY acquisition_channel, months_since_signup, cohort_size
