WITH moves AS (
    SELECT m.plan AS from_plan, if(later.customer_id IS NULL, 'churned', later.plan) AS to_state, m.customer_id
    FROM month_end_plans AS m
    LEFT JOIN month_end_plans AS later
        ON later.customer_id = m.customer_id AND later.calendar_month = m.calendar_month + INTERVAL 1 MONTH
    WHERE m.mrr > 0 AND m.calendar_month >= (SELECT calendar_start FROM reporting_period)
        AND m.calendar_month < (SELECT calendar_end FROM reporting_period)
),
pairs AS (
    SELECT * FROM (SELECT plan_name AS from_plan FROM listed_plans),
        (SELECT plan_name AS to_state FROM listed_plans UNION ALL SELECT 'churned')
)
SELECT
    from_plan,
    to_state,
    count(customer_id) AS n_moves,
    coalesce(n_moves / nullif(sum(n_moves) OVER (PARTITION BY from_plan), 0), (from_plan = to_state)::INT)
        AS probability
FROM pairs LEFT JOIN moves USING (from_plan, to_state)
GROUP BY from_plan, to_state
