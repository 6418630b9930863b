SELECT
    e.customer_id, e.customer_event_seq, e.event_id, e.event_date, e.plan_from,
    coalesce(earlier.plan_to, c.initial_plan) AS expected_plan,
    earlier.event_id AS previous_event_id
FROM fact_subscription_event AS e
JOIN stg_customers AS c ON c.customer_id = e.customer_id
ASOF LEFT JOIN (SELECT * FROM fact_subscription_event WHERE plan_to IS NOT NULL) AS earlier
    ON e.customer_id = earlier.customer_id AND e.customer_event_seq > earlier.customer_event_seq
WHERE e.event_date IS NOT NULL AND lower(e.plan_from) <> lower(expected_plan)
