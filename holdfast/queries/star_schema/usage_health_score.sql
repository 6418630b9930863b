WITH normal AS (
    SELECT
        r.*,
        r.monthly_logins IS NOT NULL AND date_diff('month', c.signup_date, r.usage_month) IN (1, 2, 3) AS is_early,
        nullif(mean(r.monthly_logins) FILTER (is_early) OVER (PARTITION BY customer_id), 0) AS baseline_logins,
        nullif(mean(r.active_users) FILTER (is_early) OVER (PARTITION BY customer_id), 0) AS baseline_users
    FROM usage_month_readings AS r JOIN stg_customers AS c USING (customer_id)
),
terms AS (
    SELECT
        customer_id,
        usage_month,
        least(greatest(monthly_logins / baseline_logins, 0), 1) AS login_term,
        least(greatest(active_users / baseline_users, 0), 1) AS seat_term,
        if(active_users <> 0, greatest(1 - 2e-1 * (support_tickets / active_users), 0), 0) AS support_term
    FROM normal
    WHERE monthly_logins + baseline_logins + baseline_users IS NOT NULL
)
SELECT
    customer_id, usage_month, baseline_logins, baseline_users, login_term, seat_term, support_term,
    round(100 * (5e-1 * login_term + 3e-1 * seat_term + 2e-1 * support_term) * 10) / 10 AS health_score
FROM normal LEFT JOIN terms USING (customer_id, usage_month)
