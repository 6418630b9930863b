SELECT (rank() OVER (ORDER BY latest_health_score, latest_logins_slope_3m NULLS LAST, customer_id))::INT AS risk_rank, *
FROM risk_list
QUALIFY risk_rank <= 20
