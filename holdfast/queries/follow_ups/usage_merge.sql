SELECT
    merged.* EXCLUDE (is_login_gap),
    if(held.customer_id IS NULL, 'inserted', if(merged IS DISTINCT FROM (held), 'updated', 'unchanged')) AS change
FROM merged_usage_month_readings AS merged
LEFT JOIN usage_month_readings AS held
    ON held.customer_id = merged.customer_id AND held.usage_month = merged.usage_month
