SELECT
    e.*,
    f.place AS plan_from_rank,
    t.place AS plan_to_rank,
    CASE
        WHEN event_type = 'cancellation' THEN 'cancellation'
        WHEN t.place > f.place THEN 'upgrade'
        WHEN t.place < f.place THEN 'downgrade'
        ELSE 'no_change'
    END AS derived_direction,
    event_type = derived_direction AS event_type_matches_derived
FROM (
    SELECT raw.* REPLACE (
        parsed AS event_date,
        raw.event_type.trim().lower() AS event_type,
        raw.plan_from.trim() AS plan_from,
        nullif(raw.plan_to.trim(), '') AS plan_to,
        if(raw.cancellation_reason.trim() <> '', raw.cancellation_reason.trim(), 'Unknown') AS cancellation_reason
    )
    FROM (SELECT DISTINCT * FROM subscription_events) AS raw
    LEFT JOIN date_spellings ON spelling = raw.event_date
) AS e
LEFT JOIN listed_plans AS f ON lower(f.plan_name) = lower(e.plan_from)
LEFT JOIN listed_plans AS t ON lower(t.plan_name) = lower(e.plan_to)
