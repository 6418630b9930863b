SELECT *, CASE WHEN n_violations = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM (
    SELECT 1, 'fact_subscription_event', 'unique', 'error', count(*)
    FROM (SELECT event_key FROM fact_subscription_event GROUP BY event_key HAVING count(event_key) > 1)
    UNION ALL
    SELECT 2, 'dim_customer', 'not_null', 'error', count(*) FROM dim_customer WHERE risk_segment IS NULL
    UNION ALL
    SELECT 3, 'dim_customer', 'accepted_values', 'error', count(DISTINCT current_plan) FROM dim_customer
    WHERE current_plan NOT IN ('Starter', 'Growth', 'Pro', 'Enterprise', 'Legacy')
    UNION ALL
    SELECT 4, 'fact_subscription_event', 'relationships', 'error', count(plan_to)
    FROM fact_subscription_event ANTI JOIN listed_plans ON plan_name = plan_to
    UNION ALL
    SELECT 5, 'stg_usage_events', 'relationships', 'warn', count(customer_id)
    FROM stg_usage_events ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 6, 'stg_customers', 'not_null', 'warn', count(*) FROM stg_customers WHERE industry IS NULL
    UNION ALL
    SELECT 7, 'fact_customer_month', 'sql', 'warn', count(*) FROM fact_customer_month WHERE active_users > monthly_logins
) AS rules(rule_no, model, kind, severity, n_violations)
