WITH declared AS (
    SELECT model, unnest(names) AS check_name
    FROM (VALUES
        ('stg_customers',
            ['unique:customer_id', 'not_null:customer_id', 'not_null:signup_date', 'accepted_values:initial_plan']),
        ('stg_subscription_events',
            ['unique:event_id', 'not_null:event_id', 'not_null:event_date', 'accepted_values:event_type',
             'relationships:customer_id', 'check_events_before_signup']),
        ('stg_usage_events',
            ['not_null:customer_id', 'not_null:usage_month', 'not_null:active_users',
             'check_usage_month_unique', 'check_usage_before_signup']),
        ('dim_customer', ['unique:customer_id', 'not_null:customer_id']),
        ('fact_customer_month',
            ['unique:customer_month_key', 'not_null:customer_month_key', 'relationships:customer_id']),
        ('fact_subscription_event', ['unique:event_id', 'not_null:event_id', 'relationships:customer_id'])
    ) AS checks(model, names)
),
violations(model, check_name, n) AS (
    SELECT model, 'unique:' || column_name, 1 FROM check_unique
    UNION ALL SELECT model, 'not_null:' || column_name, 1 FROM check_not_null
    UNION ALL SELECT model, 'accepted_values:' || column_name, 1 FROM check_accepted_values
    UNION ALL SELECT model, 'relationships:customer_id', n_rows FROM check_relationships
    UNION ALL SELECT 'stg_usage_events', 'check_usage_month_unique', 1 FROM check_usage_month_unique
    UNION ALL SELECT 'stg_usage_events', 'check_usage_before_signup', 1 FROM check_usage_before_signup
    UNION ALL SELECT 'stg_subscription_events', 'check_events_before_signup', 1 FROM check_events_before_signup
)
SELECT
    model,
    check_name,
    if(check_name LIKE '%before_signup', 'warn', 'error') AS severity,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n_violations,
    if(n_violations = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
FROM declared LEFT JOIN violations USING (model, check_name)
GROUP BY model, check_name
