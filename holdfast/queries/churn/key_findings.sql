WITH findings(finding, n_cases, out_of) AS (
    SELECT unnest(['cancelled_after_falling_logins', 'cancelled_after_low_health']),
        unnest([n_negative_slope, n_low_health]), n_cancelled
    FROM validate_churn_signal WHERE anchor = 'final_active_month'
    UNION ALL
    SELECT 'silently_churned', (SELECT count(*) FROM silent_churn), count(*) FROM dim_customer WHERE NOT is_churned
    UNION ALL
    SELECT 'billed_after_cancelling', count(DISTINCT customer_id), (SELECT count(churn_date) FROM dim_customer)
    FROM fact_subscription_event WHERE is_event_after_churn
    UNION ALL
    SELECT unnest(['plan_change_mislabeled', 'plan_change_keeps_plan']),
        unnest([coalesce(sum(n_events) FILTER (is_mismatch), 0), coalesce(sum(n_same_plan), 0)])::BIGINT,
        coalesce(sum(n_events), 0)::BIGINT
    FROM dq_event_label_mismatches
)
SELECT *, n_cases / nullif(out_of, 0) AS share FROM findings
