SELECT
    calendar_month,
    if(health_score < 60, 'high_risk', if(health_score < 80 OR logins_slope_3m < -1, 'watch', 'healthy'))
        AS risk_segment,
    count(*) AS n_customers,
    count(*) FILTER (is_hit) AS n_hits,
    n_hits / n_customers AS hit_rate,
    hit_rate / nullif(sum(n_hits) OVER same_month / sum(n_customers) OVER same_month, 0) AS lift
FROM scored_months
WHERE calendar_month <= (SELECT calendar_end - INTERVAL 3 MONTH FROM reporting_period)
GROUP BY calendar_month, risk_segment
WINDOW same_month AS (PARTITION BY calendar_month)
