SELECT
    customer_id, usage_month, months_since_signup, monthly_logins, active_users, support_tickets, is_login_gap,
    churn_date, is_churned,
    date_diff('month', churn_date, usage_month) = 0 AS is_churn_month,
    (date_diff('month', churn_date, usage_month) > 0) IS TRUE AS is_post_churn,
    baseline_logins, logins_slope_3m, health_score
FROM usage_month_readings
JOIN usage_login_slope USING (customer_id, usage_month)
JOIN usage_health_score USING (customer_id, usage_month)
JOIN int_customer_lifecycle USING (customer_id)
