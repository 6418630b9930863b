SELECT
    month,
    coalesce(max(mrr_change) FILTER (movement = 'new'), 0) AS new,
    coalesce(max(mrr_change) FILTER (movement = 'expansion'), 0) AS expansion,
    coalesce(max(mrr_change) FILTER (movement = 'contraction'), 0) AS contraction,
    coalesce(max(mrr_change) FILTER (movement = 'churn_loss'), 0) AS churn_loss,
    CAST(sum(coalesce(sum(mrr_change), 0)) OVER (ORDER BY month) AS BIGINT) AS ending_mrr
FROM mrr_movements
WHERE month IS NOT NULL
GROUP BY month
