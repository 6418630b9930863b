SELECT
    event_type,
    derived_direction,
    count(*) AS n_events,
    n_events / sum(n_events) OVER () AS share,
    event_type <> derived_direction AS is_mismatch,
    count(*) FILTER (plan_from_rank = plan_to_rank) AS n_same_plan
FROM stg_subscription_events
WHERE event_type IN ('upgrade', 'downgrade')
GROUP BY event_type, derived_direction
