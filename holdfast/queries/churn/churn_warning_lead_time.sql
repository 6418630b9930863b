-- A month belongs to a run if as many months warn from it to churn as lie between the two.
WITH months AS (
    SELECT
        customer_id,
        usage_month,
        date_diff('month', usage_month, churn_date) AS distance,
        distance = count(*) FILTER (health_score < 80 OR logins_slope_3m < -1) OVER to_churn AS in_warning_run,
        distance = count(*) FILTER (health_score < 60) OVER to_churn AS in_high_risk_run
    FROM int_customer_month_usage
    WHERE distance > 0
    WINDOW to_churn AS (PARTITION BY customer_id ORDER BY usage_month DESC)
)
SELECT
    customer_id,
    churn_date,
    count(*) FILTER (in_warning_run) AS warning_months,
    min(usage_month) FILTER (in_warning_run) AS first_warning_month,
    count(*) FILTER (in_high_risk_run) AS high_risk_months
FROM int_customer_lifecycle LEFT JOIN months USING (customer_id)
WHERE is_churned
GROUP BY ALL
