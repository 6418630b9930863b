WITH seats AS (
    SELECT customer_id, plan_name, place, price, max(active_users) AS users
    FROM int_customer_lifecycle
    JOIN listed_plans ON lower(plan_name) = lower(current_plan)
    JOIN usage_month_readings USING (customer_id)
    WHERE NOT is_churned AND monthly_logins > 0 AND active_users IS NOT NULL
        AND date_diff('month', usage_month, (SELECT calendar_end FROM reporting_period)) BETWEEN 0 AND 2
    GROUP BY ALL
),
typical AS (SELECT plan_name, place, price, quantile_disc(users, 0.5) AS users FROM seats GROUP BY ALL)
SELECT DISTINCT ON (customer_id)
    customer_id,
    if(t.place > s.place, 'outgrown', 'overpaying') AS verdict,
    s.plan_name AS plan,
    t.plan_name AS fitting_plan,
    s.users,
    t.users AS fitting_plan_users,
    t.price - s.price AS mrr_at_stake
FROM seats AS s JOIN typical AS t ON s.users <> t.users AND t.place - s.place = sign(s.users::BIGINT - t.users)
ORDER BY t.place DESC
