SELECT
    c.* EXCLUDE (signup_date_raw),
    coalesce(changed.plan_to, c.initial_plan) AS current_plan,
    cancelled.event_date AS churn_date,
    cancelled.cancellation_reason AS churn_reason,
    cancelled.customer_id IS NOT NULL AS is_churned,
    date_diff('month', c.signup_date, coalesce(churn_date, (SELECT as_of_date FROM reporting_period)))
        AS lifetime_months,
    (
        SELECT count(*) FROM stg_subscription_events AS e
        WHERE e.customer_id = c.customer_id AND e.event_date > cancelled.event_date
    ) AS n_events_after_churn
FROM stg_customers AS c
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) * FROM stg_subscription_events
    WHERE derived_direction = 'cancellation' AND event_date IS NOT NULL
    ORDER BY event_date, event_id, cancellation_reason
) AS cancelled ON cancelled.customer_id = c.customer_id
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) * FROM stg_subscription_events
    WHERE derived_direction IN ('upgrade', 'downgrade')
    ORDER BY event_date DESC NULLS LAST, event_id DESC, plan_to DESC
) AS changed ON changed.customer_id = c.customer_id
