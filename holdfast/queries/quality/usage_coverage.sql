SELECT
    calendar_month,
    count(c.customer_id) AS n_expected,
    n_expected - count(r.customer_id) AS n_missing,
    count(*) FILTER (is_login_gap) AS n_gap,
    count(*) FILTER (monthly_logins <= 0) AS n_idle,
    count(*) FILTER (monthly_logins > 0) AS n_active,
    (n_active + n_idle) / nullif(n_expected, 0) AS coverage
FROM reporting_months
LEFT JOIN int_customer_lifecycle AS c
    ON signup_date <= last_day(calendar_month) AND coalesce(churn_date, 'infinity') >= calendar_month
LEFT JOIN usage_month_readings AS r ON r.customer_id = c.customer_id AND r.usage_month = calendar_month
GROUP BY calendar_month
