SELECT
    u.customer_id,
    CAST(try_strptime(u.usage_month, '%Y-%m') AS DATE) AS usage_month,
    u.monthly_logins,
    u.monthly_logins IS NULL AS is_login_gap,
    u.active_users,
    u.support_tickets
FROM usage_events AS u
ANTI JOIN usage_rejects AS r ON r.usage_month = u.usage_month
