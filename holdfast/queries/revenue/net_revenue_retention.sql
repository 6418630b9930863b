SELECT
    CAST(base.calendar_month + INTERVAL 1 YEAR AS DATE) AS calendar_month,
    acquisition_channel,
    count(*) AS n_customers,
    sum(base.mrr)::BIGINT AS starting_mrr,
    sum(coalesce(later.mrr, 0))::BIGINT AS net_mrr,
    sum(least(base.mrr, coalesce(later.mrr, 0)))::BIGINT AS gross_mrr,
    net_mrr / starting_mrr AS net_retention,
    gross_mrr / starting_mrr AS gross_retention
FROM month_end_plans AS base
JOIN stg_customers AS c ON c.customer_id = base.customer_id
LEFT JOIN month_end_plans AS later
    ON later.customer_id = base.customer_id AND later.calendar_month = base.calendar_month + INTERVAL 1 YEAR
WHERE base.mrr > 0 AND base.calendar_month BETWEEN (SELECT calendar_start FROM reporting_period)
    AND (SELECT calendar_end - INTERVAL 12 MONTH FROM reporting_period)
GROUP BY base.calendar_month, acquisition_channel
