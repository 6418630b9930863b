WITH seen AS (
    SELECT
        customer_id,
        last(health_score ORDER BY usage_month) AS score,
        last(logins_slope_3m ORDER BY usage_month) AS slope,
        max(usage_month) FILTER (monthly_logins > 0) AS active_until,
        date_diff('month', active_until, max(max(usage_month)) OVER ()) AS idle_months
    FROM int_customer_month_usage
    GROUP BY customer_id
)
SELECT
    md5(customer_id) AS customer_key, customer_id, signup_date,
    make_date(year(signup_date), month(signup_date), 1) AS signup_month,
    initial_plan, acquisition_channel, industry, company_size_employees, current_plan,
    is_churned, churn_date, churn_reason, lifetime_months, n_events_after_churn,
    score AS latest_health_score,
    slope AS latest_logins_slope_3m,
    active_until AS last_active_month,
    idle_months AS months_since_last_active,
    if(is_churned, 'churned', if(score < 60, 'high_risk', if(score < 80 OR slope < -1, 'watch', 'healthy')))
        AS risk_segment
FROM int_customer_lifecycle LEFT JOIN seen USING (customer_id)
