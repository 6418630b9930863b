SELECT
    md5(event_id) AS event_key, md5(customer_id) AS customer_key, event_id, customer_id, event_date,
    event_type AS event_type_raw, derived_direction,
    event_type <> derived_direction AS is_mislabeled_source,
    plan_from, plan_to,
    (SELECT price FROM listed_plans WHERE plan_name = plan_from) AS plan_from_price,
    (SELECT price FROM listed_plans WHERE plan_name = plan_to) AS plan_to_price,
    (SELECT coalesce(max(price), 0) FROM listed_plans WHERE plan_name = plan_to)
        - (SELECT price FROM listed_plans WHERE plan_name = plan_from) AS mrr_delta,
    cancellation_reason,
    row_number() OVER (
        PARTITION BY customer_id ORDER BY event_date, event_id, event_type, plan_from, plan_to, cancellation_reason
    ) AS customer_event_seq,
    if(is_churned, event_date > churn_date, false) AS is_event_after_churn
FROM stg_subscription_events LEFT JOIN int_customer_lifecycle USING (customer_id)
