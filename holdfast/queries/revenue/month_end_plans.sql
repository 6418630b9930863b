-- Each customer's plan and price on the last day of each reporting month and of the month before the first.
SELECT customer_id, calendar_month, plan, monthly_price AS mrr
FROM (
    SELECT calendar_month FROM reporting_months
    UNION SELECT CAST(calendar_start - INTERVAL 1 MONTH AS DATE) FROM reporting_period
)
JOIN plan_history
    ON last_day(calendar_month) >= valid_from AND last_day(calendar_month) < coalesce(valid_to, 'infinity')
