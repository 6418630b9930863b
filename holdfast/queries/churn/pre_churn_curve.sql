SELECT
    distance AS months_before_churn,
    count(*) AS n_customers,
    round(mean(ratio) * 100 * 10) / 10 AS avg_indexed_logins,
    max(n_customers) OVER () AS sample_size
FROM pre_churn_ratios
GROUP BY distance
