SELECT model, customer_id, count(*) AS n_rows
FROM (
    SELECT 'stg_subscription_events' AS model, customer_id
    FROM stg_subscription_events ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'fact_customer_month', customer_id FROM fact_customer_month ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'fact_subscription_event', customer_id
    FROM fact_subscription_event ANTI JOIN dim_customer USING (customer_id)
)
WHERE customer_id IS NOT NULL
GROUP BY ALL
