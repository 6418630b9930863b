SELECT analysis, n_rows, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'silent_churn', count(*), sum(months_since_last_active) FROM silent_churn
    UNION ALL SELECT 'retention_by_channel', count(*), sum(active_customers) FROM retention_by_channel
    UNION ALL SELECT 'inactivity_spells', count(*), sum(n_months) FROM inactivity_spells
    UNION ALL SELECT 'risk_backtest', count(*), sum(n_hits) FROM risk_backtest
    UNION ALL SELECT 'survival_by_channel', count(*), sum(n_at_risk) FROM survival_by_channel
    UNION ALL SELECT 'monthly_churn_rate', count(*), sum(churned_customers) FROM monthly_churn_rate
    UNION ALL SELECT 'churn_reason_ranking', count(*), sum(lost_mrr) FROM churn_reason_ranking
    UNION ALL SELECT 'net_revenue_retention', count(*), sum(net_mrr) FROM net_revenue_retention
    UNION ALL SELECT 'mrr_reconciliation', count(*), sum(difference) FROM mrr_reconciliation
) AS results(analysis, n_rows, total)
