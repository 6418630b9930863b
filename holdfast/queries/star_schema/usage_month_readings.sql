SELECT DISTINCT ON (customer_id, usage_month) *
FROM stg_usage_events
WHERE customer_id IS NOT NULL AND usage_month IS NOT NULL
ORDER BY monthly_logins DESC NULLS LAST, active_users DESC NULLS LAST, support_tickets DESC NULLS LAST
