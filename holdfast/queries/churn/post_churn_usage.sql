SELECT
    customer_id,
    churn_date,
    count(*) AS n_months,
    count(*) FILTER (monthly_logins > 0) AS n_active_months,
    sum(greatest(monthly_logins, 0))::BIGINT AS total_logins,
    max(usage_month) FILTER (monthly_logins > 0) AS last_active_month,
    count(*) FILTER (monthly_logins = 0 AND active_users > 0) AS n_zombie_months,
    if(n_active_months > 0, 'still_using', if(n_zombie_months > 0, 'zombie', 'quiet')) AS verdict
FROM int_customer_month_usage
WHERE is_post_churn
GROUP BY customer_id, churn_date
