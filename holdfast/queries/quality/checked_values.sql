-- Every value of a column that is checked for nulls, with the identity of its row.
SELECT 'stg_customers' AS model, unnest(['customer_id', 'signup_date']) AS column_name,
    unnest([customer_id, signup_date::TEXT]) AS value, customer_id, NULL::TEXT AS event_id, signup_date AS row_date
FROM stg_customers
UNION ALL
SELECT 'stg_subscription_events', unnest(['event_id', 'event_date']), unnest([event_id, event_date::TEXT]),
    customer_id, event_id, event_date
FROM stg_subscription_events
UNION ALL
SELECT 'stg_usage_events', unnest(['customer_id', 'usage_month', 'active_users']),
    unnest([customer_id, usage_month::TEXT, active_users::TEXT]), customer_id, NULL, usage_month
FROM stg_usage_events
UNION ALL
SELECT 'dim_customer', 'customer_id', customer_id, customer_id, NULL, signup_date FROM dim_customer
UNION ALL
SELECT 'fact_customer_month', 'customer_month_key', customer_month_key, customer_id, NULL, calendar_month
FROM fact_customer_month
UNION ALL
SELECT 'fact_subscription_event', 'event_id', event_id, customer_id, event_id, event_date
FROM fact_subscription_event
