WITH RECURSIVE chances AS (
    SELECT from_plan, to_state, probability FROM plan_transition_matrix UNION ALL SELECT 'churned', 'churned', 1
),
mix(months_ahead, state, expected_customers) AS (
    SELECT 0, from_plan, (
        SELECT count(*)::DOUBLE FROM month_end_plans
        WHERE calendar_month = (SELECT calendar_end FROM reporting_period) AND plan = from_plan
    )
    FROM (SELECT DISTINCT from_plan FROM chances)
    UNION ALL
    SELECT months_ahead + 1, to_state, sum(expected_customers * probability)
    FROM mix JOIN chances ON from_plan = state
    WHERE months_ahead < 36
    GROUP BY months_ahead, to_state
)
SELECT mix.*, expected_customers * coalesce(price, 0) AS expected_mrr
FROM mix LEFT JOIN listed_plans ON plan_name = state
