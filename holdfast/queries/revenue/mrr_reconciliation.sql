SELECT
    customer_id,
    CASE is_churned WHEN true THEN 'churned' WHEN false THEN 'subscribed' ELSE 'unknown' END AS customer_status,
    CAST(coalesce(balance, 0) AS BIGINT) AS ledger_mrr,
    CAST(coalesce(price, 0) AS BIGINT) AS plan_mrr,
    ledger_mrr - plan_mrr AS difference
FROM int_customer_lifecycle
LEFT JOIN listed_plans ON lower(plan_name) = if(is_churned, NULL, lower(current_plan))
FULL JOIN (SELECT customer_id, sum(amount) AS balance FROM ledger_entries GROUP BY ALL) USING (customer_id)
WHERE customer_id IS NOT NULL AND difference <> 0
