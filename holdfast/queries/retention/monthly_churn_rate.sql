SELECT
    calendar_month,
    count(*) FILTER (signup_date < calendar_month) AS opening_customers,
    count(*) FILTER (signup_date >= calendar_month) AS new_customers,
    count(*) FILTER (churn_date <= last_day(calendar_month)) AS churned_customers,
    opening_customers + new_customers - churned_customers AS closing_customers,
    count(*) FILTER (signup_date < calendar_month AND churn_date <= last_day(calendar_month))
        / nullif(opening_customers, 0) AS churn_rate
FROM reporting_months
LEFT JOIN (SELECT * FROM int_customer_lifecycle WHERE (churn_date < signup_date) IS NOT TRUE)
    ON signup_date <= last_day(calendar_month) AND coalesce(churn_date, 'infinity') >= calendar_month
GROUP BY calendar_month
