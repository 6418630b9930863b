-- The months in which an alert could have been raised, and whether churn followed within three.
SELECT f.*, (date_diff('month', calendar_month, churn_date) <= 3) IS TRUE AS is_hit
FROM fact_customer_month AS f JOIN int_customer_lifecycle USING (customer_id)
WHERE health_score IS NOT NULL AND months_since_signup >= 3 AND is_churn_month IS NOT TRUE
