SELECT DISTINCT
    customer_id,
    event_date AS cancellation_date,
    usage_month,
    date_diff('month', usage_month, event_date) AS months_before,
    monthly_logins, active_users, support_tickets
FROM stg_subscription_events JOIN usage_month_readings USING (customer_id)
WHERE event_type = 'cancellation' AND months_before BETWEEN 0 AND 6
