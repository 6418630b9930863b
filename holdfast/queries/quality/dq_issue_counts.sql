WITH dates AS (
    SELECT 'crm_customers' AS source_table, signup_date AS spelling FROM crm_customers
    UNION ALL SELECT 'subscription_events', event_date FROM subscription_events
)
SELECT t.source_table, 'date_' || f.name AS issue, (
    SELECT count(*) FROM dates AS d LEFT JOIN date_spellings USING (spelling)
    WHERE d.source_table = t.source_table AND coalesce(form, 'unusable') = f.name
) AS n_rows
FROM unnest(['crm_customers', 'subscription_events']) AS t(source_table),
    unnest(['iso', 'slash', 'month_name', 'unusable']) AS f(name)
UNION ALL
SELECT 'crm_customers', 'odd_plan_casing', count(*)
FROM stg_customers JOIN plan_spellings ON spelled = initial_plan AND spelled <> titled
UNION ALL SELECT 'subscription_events', 'odd_plan_casing', count(*) FROM normalize_plan_names WHERE was_changed
UNION ALL
SELECT 'subscription_events', 'exact_duplicates', count(*) - (SELECT count(*) FROM stg_subscription_events)
FROM subscription_events
UNION ALL SELECT 'subscription_events', 'mislabeled', count(*) FROM fact_subscription_event WHERE is_mislabeled_source
UNION ALL SELECT 'subscription_events', 'after_churn', count(*) FROM fact_subscription_event WHERE is_event_after_churn
UNION ALL SELECT 'usage_events', 'null_logins', count(*) FROM stg_usage_events WHERE is_login_gap
UNION ALL SELECT 'usage_events', 'malformed_month', count(*) FROM usage_rejects
