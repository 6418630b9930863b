SELECT event_id, customer_id, plan_from, plan_to, was_changed, coalesce(t.price, 0) - f.price AS mrr_delta
FROM repaired_stg_subscription_events
LEFT JOIN listed_plans AS f ON f.plan_name = plan_from
LEFT JOIN listed_plans AS t ON t.plan_name = plan_to
