SELECT risk_segment, segment_order, count(customer_id) AS n_customers
FROM (VALUES ('high_risk', 1), ('watch', 2), ('healthy', 3)) AS segments(risk_segment, segment_order)
LEFT JOIN risk_list USING (risk_segment)
GROUP BY ALL
