SELECT 'stg_customers' AS model, 'initial_plan' AS column_name, initial_plan AS value, count(*) AS n_rows
FROM stg_customers
WHERE initial_plan NOT IN (SELECT plan_name FROM listed_plans)
GROUP BY ALL
UNION ALL
SELECT 'stg_subscription_events', 'event_type', event_type, count(*)
FROM stg_subscription_events
WHERE event_type NOT IN ('upgrade', 'downgrade', 'cancellation')
GROUP BY ALL
