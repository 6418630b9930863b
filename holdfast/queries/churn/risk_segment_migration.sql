WITH segments AS (
    SELECT customer_id, calendar_month, CASE
        WHEN churn_date <= last_day(calendar_month) THEN 'churned'
        WHEN health_score IS NULL THEN 'unscored'
        ELSE if(health_score < 60, 'high_risk', if(health_score < 80 OR logins_slope_3m < -1, 'watch', 'healthy'))
    END AS segment
    FROM fact_customer_month JOIN int_customer_lifecycle USING (customer_id)
)
SELECT
    later.calendar_month,
    earlier.segment AS from_segment,
    later.segment AS to_segment,
    count(*) AS n_customers,
    n_customers / sum(n_customers) OVER (PARTITION BY later.calendar_month, earlier.segment) AS share
FROM segments AS later
JOIN segments AS earlier
    ON earlier.customer_id = later.customer_id AND earlier.calendar_month = later.calendar_month - INTERVAL 1 MONTH
GROUP BY later.calendar_month, earlier.segment, later.segment
