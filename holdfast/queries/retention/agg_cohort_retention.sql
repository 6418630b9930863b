SELECT
    signup_month AS cohort_month,
    months_since_signup,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    round(active_customers / cohort_size * 1000) / 1000 AS retention_rate
FROM (SELECT *, count(*) OVER (PARTITION BY signup_month) AS cohort_size FROM dim_customer)
JOIN fact_customer_month USING (customer_id)
WHERE monthly_logins > 0
GROUP BY signup_month, months_since_signup, cohort_size
