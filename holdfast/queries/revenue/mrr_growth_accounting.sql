WITH pairs AS (
    SELECT calendar_month, coalesce(earlier.mrr, 0) AS was, coalesce(m.mrr, 0) AS pays
    FROM month_end_plans AS m
    FULL JOIN (
        SELECT customer_id, CAST(calendar_month + INTERVAL 1 MONTH AS DATE) AS calendar_month, mrr FROM month_end_plans
    ) AS earlier USING (customer_id, calendar_month)
)
SELECT
    calendar_month,
    sum(if(was = 0, pays, 0))::BIGINT AS new,
    sum(if(was > 0 AND pays > was, pays - was, 0))::BIGINT AS expansion,
    sum(if(pays > 0 AND pays < was, pays - was, 0))::BIGINT AS contraction,
    sum(if(pays = 0, -was, 0))::BIGINT AS churn_loss,
    coalesce(sum(pays), 0)::BIGINT AS ending_mrr,
    (new + expansion) / nullif(-contraction - churn_loss, 0) AS quick_ratio
FROM reporting_months LEFT JOIN pairs USING (calendar_month)
GROUP BY calendar_month
