SELECT cohort, cohort_size, COLUMNS('^(\d+)_rate$') AS 'rate_\1', COLUMNS('^(\d+)_active$') AS 'active_\1'
FROM quarterly_retention
PIVOT (
    max(retention_rate) AS rate, max(active_customers) AS active
    FOR months_since_signup IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)
    GROUP BY cohort, cohort_size
)
