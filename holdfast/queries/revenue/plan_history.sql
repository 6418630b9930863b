WITH steps AS (
    SELECT DISTINCT ON (customer_id, day) customer_id, day, titled AS plan, churn_date
    FROM (
        SELECT customer_id, signup_date AS day, NULL::TEXT AS event_id, initial_plan AS spelled FROM stg_customers
        UNION ALL
        SELECT customer_id, event_date, event_id, plan_to FROM stg_subscription_events
        WHERE derived_direction IN ('upgrade', 'downgrade')
    )
    JOIN int_customer_lifecycle USING (customer_id)
    LEFT JOIN plan_spellings USING (spelled)
    WHERE day >= signup_date AND day < coalesce(churn_date, 'infinity')
    ORDER BY event_id DESC NULLS LAST, spelled DESC
),
starts AS (
    SELECT * FROM steps
    QUALIFY lag([plan]) OVER (PARTITION BY customer_id ORDER BY day) IS DISTINCT FROM [plan]
)
SELECT
    customer_id,
    plan,
    day AS valid_from,
    coalesce(lead(day) OVER (PARTITION BY customer_id ORDER BY day), churn_date) AS valid_to,
    coalesce(price, 0) AS monthly_price
FROM starts LEFT JOIN listed_plans ON plan_name = plan
