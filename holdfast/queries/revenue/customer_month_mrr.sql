SELECT m.*, m.mrr - coalesce(earlier.mrr, 0) AS mrr_change, (monthly_logins > 0) IS TRUE AS is_active
FROM month_end_plans AS m
SEMI JOIN reporting_months AS r ON r.calendar_month = m.calendar_month
LEFT JOIN month_end_plans AS earlier
    ON earlier.customer_id = m.customer_id AND earlier.calendar_month = m.calendar_month - INTERVAL 1 MONTH
LEFT JOIN usage_month_readings AS u ON u.customer_id = m.customer_id AND u.usage_month = m.calendar_month
