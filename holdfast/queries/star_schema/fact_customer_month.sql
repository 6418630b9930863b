SELECT
    md5(format('{}|{}', c.customer_id, m.calendar_month)) AS customer_month_key,
    md5(c.customer_id) AS customer_key,
    c.customer_id, calendar_month, months_since_signup, monthly_logins, active_users, support_tickets,
    is_login_gap, health_score, logins_slope_3m,
    (monthly_logins > 0) IS TRUE AS is_active,
    is_churn_month, is_post_churn
FROM (
    SELECT customer_id, signup_date, least(l.churn_date, max(usage_month)) AS ends
    FROM int_customer_lifecycle AS l JOIN int_customer_month_usage USING (customer_id)
    GROUP BY customer_id, signup_date, l.churn_date
) AS c
JOIN reporting_months AS m ON last_day(calendar_month) >= signup_date AND calendar_month <= ends
LEFT JOIN int_customer_month_usage AS u ON (u.customer_id, u.usage_month) = (c.customer_id, m.calendar_month)
