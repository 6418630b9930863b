-- Each staged plan name and its spelling in title case.
SELECT spelled, array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(spelled, ' ')], ' ') AS titled
FROM (
    SELECT initial_plan AS spelled FROM stg_customers
    UNION SELECT unnest([plan_from, plan_to]) FROM stg_subscription_events
)
WHERE spelled IS NOT NULL
