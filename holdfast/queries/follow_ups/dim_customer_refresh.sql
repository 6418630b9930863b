SELECT refreshed.*, held.risk_segment AS previous_risk_segment
FROM merged_dim_customer AS refreshed LEFT JOIN dim_customer AS held USING (customer_id)
