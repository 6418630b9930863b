-- The inactive months of one spell have the same number of active months before them.
SELECT
    customer_id,
    min(calendar_month) AS first_month,
    max(calendar_month) AS last_month,
    count(*) AS n_months,
    count(*) - count(monthly_logins) AS n_unmeasured,
    if(active_before < active_ever, 'returned', if(is_churned, 'churned', 'open')) AS outcome
FROM (
    SELECT
        *,
        sum(is_active::INT) OVER (PARTITION BY customer_id ORDER BY calendar_month) AS active_before,
        sum(is_active::INT) OVER (PARTITION BY customer_id) AS active_ever
    FROM fact_customer_month
)
JOIN int_customer_lifecycle USING (customer_id)
WHERE NOT is_active
GROUP BY customer_id, active_before, active_ever, is_churned
