SELECT
    year(churn_date) || '-Q' || quarter(churn_date) AS churn_quarter,
    (rank() OVER (PARTITION BY churn_quarter ORDER BY count(*) DESC, lower(churn_reason)))::INT AS reason_rank,
    lower(churn_reason) AS reason,
    count(*) AS n_customers,
    n_customers / sum(n_customers) OVER (PARTITION BY churn_quarter) AS share,
    coalesce(sum(price), 0)::BIGINT AS lost_mrr
FROM int_customer_lifecycle LEFT JOIN listed_plans ON lower(plan_name) = lower(current_plan)
WHERE is_churned
GROUP BY churn_quarter, lower(churn_reason)
QUALIFY reason_rank <= 10
