SELECT
    acquisition_channel,
    age AS months_since_signup,
    count(*) AS n_at_risk,
    count(*) FILTER (age = lifetime_months AND is_churned) AS n_churned,
    count(*) FILTER (age = lifetime_months AND NOT is_churned) AS n_censored,
    product(1 - n_churned / n_at_risk) OVER (PARTITION BY acquisition_channel ORDER BY age) AS survival
FROM (SELECT *, unnest(range(lifetime_months + 1)) AS age FROM int_customer_lifecycle)
GROUP BY acquisition_channel, age
