SELECT
    year(calendar_month) AS calendar_year,
    industry,
    place AS plan_rank,
    count(*) AS n_customer_months,
    count(DISTINCT customer_id) FILTER (is_active) AS n_active_customers,
    CAST(sum(monthly_logins) AS BIGINT) AS total_logins,
    mean(health_score) AS avg_health
FROM fact_customer_month
JOIN dim_customer USING (customer_id)
LEFT JOIN listed_plans ON plan_name = current_plan
GROUP BY ALL
