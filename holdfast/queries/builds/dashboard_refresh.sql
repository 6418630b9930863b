SELECT
    (SELECT coalesce(max(sample_size), 0) FROM pre_churn_curve) AS churned_in_sample,
    (SELECT count(DISTINCT cohort) FROM quarterly_retention) AS n_cohorts,
    (
        SELECT first(cohort ORDER BY retention_rate DESC, cohort) FROM quarterly_retention
        WHERE months_since_signup = 12
    ) AS best_cohort,
    (SELECT max(month) FROM mrr_waterfall) AS last_month,
    (SELECT last(w.ending_mrr ORDER BY month) FROM mrr_waterfall AS w) AS ending_mrr,
    (SELECT n_customers FROM risk_segment_counts WHERE segment_order = 1) AS n_high_risk,
    (SELECT n_customers FROM risk_segment_counts WHERE segment_order = 2) AS n_watch,
    (SELECT n_customers FROM risk_segment_counts WHERE segment_order = 3) AS n_healthy,
    (SELECT customer_id FROM top_at_risk WHERE risk_rank = 1) AS first_to_call
