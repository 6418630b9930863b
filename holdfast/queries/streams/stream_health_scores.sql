SELECT
    customer_id, latest_month, latest_health_score, latest_logins_slope_3m, last_active_month,
    CASE
        WHEN latest_health_score < 60 THEN 'high_risk'
        ELSE if(latest_health_score < 80 OR latest_logins_slope_3m < -1, 'watch', 'healthy')
    END AS alert_level
FROM dim_customer
JOIN (SELECT customer_id, max(usage_month) AS latest_month FROM usage_month_readings GROUP BY ALL) USING (customer_id)
