WITH versions AS (
    SELECT
        month,
        [coalesce(amount, 0) FOR amount IN [p.new, p.expansion, p.contraction, p.churn_loss]] AS published,
        [coalesce(amount, 0) FOR amount IN [r.new, r.expansion, r.contraction, r.churn_loss]] AS restated
    FROM mrr_waterfall AS p FULL JOIN merged_mrr_waterfall AS r USING (month)
)
SELECT
    month,
    list_sum(published)::BIGINT AS published_net,
    list_sum(restated)::BIGINT AS restated_net,
    (sum(published_net) OVER (ORDER BY month))::BIGINT AS published_ending_mrr,
    (sum(restated_net) OVER (ORDER BY month))::BIGINT AS restated_ending_mrr,
    published <> restated AS is_restated
FROM versions
