WITH anchored AS (
    SELECT 'churn_month' AS anchor, * FROM int_customer_month_usage WHERE is_churn_month
    UNION ALL (
        SELECT DISTINCT ON (customer_id) 'final_active_month', * FROM int_customer_month_usage
        WHERE monthly_logins > 0 AND usage_month <= churn_date
        ORDER BY usage_month DESC
    )
),
counts AS (
    SELECT
        anchor,
        (SELECT count(churn_date) FROM int_customer_lifecycle) AS n_cancelled,
        count(customer_id) AS n_anchored,
        count(*) FILTER (logins_slope_3m < 0) AS n_negative_slope,
        count(*) FILTER (health_score < 50) AS n_low_health
    FROM unnest(['churn_month', 'final_active_month']) AS anchors(anchor) LEFT JOIN anchored USING (anchor)
    GROUP BY anchor
)
SELECT
    *,
    100 * n_negative_slope / nullif(n_cancelled, 0) AS pct_negative_slope,
    100 * n_low_health / nullif(n_cancelled, 0) AS pct_low_health
FROM counts
