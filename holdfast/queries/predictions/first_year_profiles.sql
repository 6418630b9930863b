-- The points that usage_pattern_clusters groups.
SELECT customer_id, is_churned, least(greatest(COLUMNS('^q'), 0), 2)
FROM (
    SELECT
        customer_id,
        is_churned,
        mean(monthly_logins) FILTER (months_since_signup IN (4, 5, 6)) / baseline_logins AS q2,
        mean(monthly_logins) FILTER (months_since_signup IN (7, 8, 9)) / baseline_logins AS q3,
        mean(monthly_logins) FILTER (months_since_signup IN (10, 11, 12)) / baseline_logins AS q4
    FROM int_customer_month_usage JOIN stg_customers USING (customer_id)
    WHERE signup_date < (SELECT calendar_end - INTERVAL 11 MONTH FROM reporting_period) AND baseline_logins > 0
    GROUP BY customer_id, is_churned, baseline_logins
)
