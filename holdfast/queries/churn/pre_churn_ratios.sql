-- Logins of churned customers in their last seven months, relative to their mean four to six months out.
SELECT
    customer_id,
    date_diff('month', calendar_month, churn_date) AS distance,
    mean(monthly_logins) FILTER (distance >= 4) OVER (PARTITION BY customer_id) AS base,
    monthly_logins / base AS ratio
FROM fact_customer_month JOIN int_customer_lifecycle USING (customer_id)
WHERE n_events_after_churn = 0 AND distance <= 6 AND NOT is_login_gap
QUALIFY base > 0
