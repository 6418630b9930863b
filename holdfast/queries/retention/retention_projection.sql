WITH RECURSIVE observed AS (
    SELECT c.cohort_month, c.cohort_size, age, CAST(coalesce(r.active_customers, 0) AS DOUBLE) AS active
    FROM (
        SELECT DISTINCT cohort_month, cohort_size FROM agg_cohort_retention
        WHERE cohort_month >= (SELECT calendar_start FROM reporting_period)
    ) AS c
    JOIN range(25) AS ages(age) ON age <= date_diff('month', c.cohort_month, (SELECT calendar_end FROM reporting_period))
    LEFT JOIN agg_cohort_retention AS r ON r.cohort_month = c.cohort_month AND r.months_since_signup = age
),
factors AS (
    SELECT later.age, sum(later.active) / nullif(sum(earlier.active), 0) AS factor
    FROM observed AS later
    JOIN observed AS earlier ON earlier.cohort_month = later.cohort_month AND earlier.age = later.age - 1
    GROUP BY later.age
),
cells AS (
    SELECT *, false AS is_projected FROM observed
    UNION ALL
    SELECT cohort_month, cohort_size, cells.age + 1, active * coalesce(factor, 1), true
    FROM cells LEFT JOIN factors ON factors.age = cells.age + 1
    WHERE cells.age < 24 AND cells.age >= date_diff('month', cohort_month, (SELECT calendar_end FROM reporting_period))
)
SELECT
    cohort_month, age AS months_since_signup, cohort_size, is_projected,
    active AS active_customers, active / cohort_size AS retention_rate
FROM cells
