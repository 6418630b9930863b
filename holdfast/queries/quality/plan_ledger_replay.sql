-- One event at a time; dated events are numbered first, so their numbers have no holes.
WITH RECURSIVE account(customer_id, step, held, is_closed, n_applied, n_refused, first_refused) AS (
    SELECT customer_id, 0::BIGINT, lower(initial_plan), false, 0::BIGINT, 0::BIGINT, NULL::TEXT FROM stg_customers
    UNION ALL
    SELECT
        customer_id,
        step + 1,
        if(verdict = 'moves', lower(plan_to), held),
        is_closed OR verdict = 'closes',
        n_applied + (verdict IN ('moves', 'closes'))::INT,
        n_refused + (verdict = 'refused')::INT,
        coalesce(first_refused, if(verdict = 'refused', event_id, NULL))
    FROM (
        SELECT a.*, e.event_id, e.plan_to, CASE
            WHEN is_closed THEN 'refused'
            WHEN derived_direction = 'cancellation' THEN 'closes'
            WHEN derived_direction = 'no_change' THEN 'ignored'
            WHEN lower(plan_from) = held THEN 'moves'
            ELSE 'refused'
        END AS verdict
        FROM account AS a
        JOIN fact_subscription_event AS e ON e.customer_id = a.customer_id AND e.customer_event_seq = a.step + 1
        WHERE e.event_date IS NOT NULL
    )
)
SELECT DISTINCT ON (customer_id)
    customer_id, held AS final_plan, is_closed, n_applied, n_refused, first_refused AS first_refused_event_id
FROM account
ORDER BY step DESC
