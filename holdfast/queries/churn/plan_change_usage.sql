SELECT
    e.customer_id, customer_event_seq, event_id, event_date, derived_direction,
    count(monthly_logins) FILTER (date_diff('month', usage_month, event_date) IN (1, 2, 3)) AS n_before,
    count(monthly_logins) FILTER (date_diff('month', event_date, usage_month) IN (1, 2, 3)) AS n_after,
    mean(monthly_logins) FILTER (date_diff('month', usage_month, event_date) IN (1, 2, 3)) AS logins_before,
    mean(monthly_logins) FILTER (date_diff('month', event_date, usage_month) IN (1, 2, 3)) AS logins_after,
    logins_after / nullif(logins_before, 0) AS usage_ratio
FROM fact_subscription_event AS e LEFT JOIN usage_month_readings USING (customer_id)
WHERE derived_direction IN ('upgrade', 'downgrade') AND e.customer_id IS NOT NULL AND event_date IS NOT NULL
    AND NOT is_event_after_churn
GROUP BY e.customer_id, customer_event_seq, event_id, event_date, derived_direction
