-- Each reading is joined to the readings of its span.
WITH points AS (
    SELECT
        customer_id,
        usage_month,
        date_diff('month', signup_date, usage_month) AS x,
        CAST(monthly_logins AS BIGINT) AS y,
        rank() OVER (PARTITION BY customer_id ORDER BY usage_month) AS place
    FROM usage_month_readings JOIN stg_customers USING (customer_id)
)
SELECT
    p.customer_id,
    p.usage_month,
    p.x AS months_since_signup,
    if(count(s.y) >= 2, count(s.y) * sum(s.x * s.y) - sum(s.x) * sum(s.y), NULL)
        / nullif(count(s.y) * sum(s.x * s.x) - sum(s.x) * sum(s.x), 0) AS logins_slope_3m,
    (count(s.y) * sum(s.x * s.y) - sum(s.x + 0 * s.y) * sum(s.y))
        / nullif(count(s.y) * sum(s.x * s.x + 0 * s.y) - sum(s.x + 0 * s.y) ** 2, 0) AS slope_skipping_gaps
FROM points AS p
JOIN points AS s ON s.customer_id = p.customer_id AND s.place BETWEEN p.place - 2 AND p.place
GROUP BY p.customer_id, p.usage_month, p.x
