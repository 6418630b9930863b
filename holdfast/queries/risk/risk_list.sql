SELECT
    customer_id, acquisition_channel, current_plan, risk_segment,
    COLUMNS('^latest_'), company_size_employees, months_since_last_active
FROM dim_customer
WHERE risk_segment <> 'churned' AND latest_health_score IS NOT NULL
