WITH cells AS (
    SELECT
        CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
        date_diff('month', signup_date, calendar_month) AS months_since_signup,
        count(*) AS cohort_size,
        count(*) FILTER (p.mrr > 0) AS paying_customers,
        coalesce(sum(p.mrr), 0)::BIGINT AS mrr
    FROM stg_customers
    JOIN reporting_months ON last_day(calendar_month) >= signup_date
    LEFT JOIN month_end_plans AS p USING (customer_id, calendar_month)
    WHERE signup_date >= (SELECT calendar_start FROM reporting_period)
    GROUP BY ALL
)
SELECT
    *,
    (sum(mrr) OVER (PARTITION BY cohort_month ORDER BY months_since_signup))::BIGINT AS cumulative_revenue,
    cumulative_revenue / cohort_size AS revenue_per_signup
FROM cells
