SELECT
    repaired.*,
    coalesce(plain.ending_mrr, 0) AS unrepaired_ending_mrr,
    unrepaired_ending_mrr - repaired.ending_mrr AS casing_error
FROM repaired_mrr_waterfall AS repaired
ASOF LEFT JOIN mrr_waterfall AS plain ON repaired.month >= plain.month
