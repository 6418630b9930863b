WITH spells AS (
    SELECT
        outcome,
        n_unmeasured < n_months AS is_measured,
        if(outcome = 'open', date_diff('month', first_month, (SELECT calendar_end FROM reporting_period)) + 1, n_months)
            AS lasted
    FROM inactivity_spells AS s
    SEMI JOIN fact_customer_month AS f
        ON f.customer_id = s.customer_id AND f.is_active AND f.calendar_month = first_month - INTERVAL 1 MONTH
),
months AS (
    SELECT
        idle_months,
        count(*) FILTER (is_measured) AS n_spells,
        count(*) FILTER (is_measured AND outcome = 'returned') AS n_returned,
        count(*) FILTER (is_measured AND outcome = 'churned') AS n_churned,
        count(*) FILTER (is_measured AND outcome = 'open') AS n_open,
        count(*) FILTER (NOT is_measured) AS n_unmeasured,
        greatest(count(*) FILTER (is_measured AND (outcome <> 'open' OR lasted > idle_months)), 1) AS at_risk,
        count(*) FILTER (is_measured AND outcome = 'returned' AND lasted = idle_months) / at_risk AS come_back,
        1 - count(*) FILTER (is_measured AND outcome <> 'open' AND lasted = idle_months) / at_risk AS stay_idle
    FROM (SELECT *, unnest(range(1, lasted + 1)) AS idle_months FROM spells)
    GROUP BY idle_months
),
reached AS (
    SELECT
        *,
        coalesce(product(stay_idle) OVER (ORDER BY idle_months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1)
            AS get_this_far
    FROM months
)
SELECT
    idle_months, n_spells, n_returned, n_churned, n_open, n_unmeasured,
    if(n_spells > 0, sum(get_this_far * come_back) OVER (ORDER BY idle_months DESC) / get_this_far, NULL) AS return_rate
FROM reached
