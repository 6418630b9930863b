SELECT
    customer_id, acquisition_channel, current_plan, last_active_month, months_since_last_active,
    latest_health_score, risk_segment
FROM dim_customer
WHERE risk_segment <> 'churned' AND months_since_last_active >= 3
