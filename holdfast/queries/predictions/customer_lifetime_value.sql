-- Value iteration. After 3,000 steps the discount has shrunk the rest below 1e-13 of the value.
WITH RECURSIVE paid AS (SELECT *, plan || is_active AS state FROM customer_month_mrr WHERE mrr > 0),
chances AS MATERIALIZED (
    SELECT m.state, later.state AS next_state, count(*) / sum(count(*)) OVER (PARTITION BY m.state) AS chance
    FROM paid AS m
    LEFT JOIN paid AS later
        ON later.customer_id = m.customer_id AND later.calendar_month = m.calendar_month + INTERVAL 1 MONTH
    WHERE m.calendar_month < (SELECT calendar_end FROM reporting_period)
    GROUP BY m.state, later.state
),
earnings(step, state, earned) AS (
    SELECT DISTINCT 0, state, mrr::DOUBLE FROM paid
    UNION ALL
    SELECT step + 1, chances.state, 99e-2 * sum(chance * earned)
    FROM earnings JOIN chances ON next_state = earnings.state
    WHERE step < 3000
    GROUP BY step, chances.state
)
SELECT customer_id, plan, is_active, lifetime_value
FROM paid JOIN (SELECT state, sum(earned) AS lifetime_value FROM earnings GROUP BY state) USING (state)
WHERE calendar_month = (SELECT calendar_end FROM reporting_period)
