SELECT
    CAST(grouping(acquisition_channel, industry, risk_segment) AS INT) AS total_level,
    acquisition_channel, industry, risk_segment,
    count(*) AS n_customers,
    coalesce(sum(price), 0)::BIGINT AS mrr,
    coalesce(sum(price) FILTER (months_since_last_active >= 3), 0)::BIGINT AS silent_mrr,
    mean(latest_health_score) AS avg_health
FROM dim_customer LEFT JOIN listed_plans ON lower(plan_name) = lower(current_plan)
WHERE NOT is_churned
GROUP BY CUBE (acquisition_channel, industry, risk_segment)
HAVING n_customers > 0
