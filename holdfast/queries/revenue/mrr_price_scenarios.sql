WITH prices AS (
    SELECT price_list, plan, CAST(max(assumed_monthly_price) AS BIGINT) AS price FROM price_lists GROUP BY ALL
),
entries AS (
    SELECT price_list, signup_date AS day, 'signup' AS kind, price AS delta
    FROM stg_customers JOIN prices ON plan = initial_plan AND price IS NOT NULL
    UNION ALL
    SELECT lists.price_list, event_date, derived_direction, coalesce(t.price, 0) - f.price
    FROM (SELECT DISTINCT price_list FROM prices) AS lists
    JOIN fact_subscription_event ON is_event_after_churn IS FALSE AND derived_direction <> 'no_change'
    LEFT JOIN prices AS f ON f.price_list = lists.price_list AND f.plan = plan_from
    LEFT JOIN prices AS t ON t.price_list = lists.price_list AND t.plan = plan_to
),
months AS (
    SELECT
        price_list,
        strftime(day, '%Y-%m') AS month,
        sum(if(kind = 'signup', delta, 0))::BIGINT AS new,
        sum(if(kind = 'upgrade' AND delta > 0, delta, 0))::BIGINT AS expansion,
        sum(if(kind = 'downgrade' AND delta < 0, delta, 0))::BIGINT AS contraction,
        sum(if(kind = 'cancellation', coalesce(delta, 0), 0))::BIGINT AS churn_loss
    FROM entries
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(new + expansion + contraction + churn_loss) OVER to_date)::BIGINT AS ending_mrr
FROM months
WINDOW to_date AS (PARTITION BY price_list ORDER BY month)
