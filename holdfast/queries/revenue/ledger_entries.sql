-- Every entry of the revenue ledger.
SELECT customer_id, strftime(signup_date, '%Y-%m') AS month, 'new' AS movement, price AS amount
FROM stg_customers JOIN listed_plans ON plan_name = initial_plan
UNION ALL
SELECT customer_id, strftime(event_date, '%Y-%m'), 'expansion', greatest(mrr_delta, 0)
FROM fact_subscription_event WHERE derived_direction = 'upgrade' AND NOT is_event_after_churn
UNION ALL
SELECT customer_id, strftime(event_date, '%Y-%m'), 'contraction', least(mrr_delta, 0)
FROM fact_subscription_event WHERE derived_direction = 'downgrade' AND NOT is_event_after_churn
UNION ALL
SELECT customer_id, strftime(event_date, '%Y-%m'), 'churn_loss', mrr_delta
FROM fact_subscription_event WHERE derived_direction = 'cancellation' AND NOT is_event_after_churn
