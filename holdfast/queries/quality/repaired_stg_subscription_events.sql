-- Staged events with plans in title case.
SELECT
    e.* REPLACE (f.titled AS plan_from, t.titled AS plan_to),
    (f.titled <> f.spelled OR t.titled <> t.spelled) IS TRUE AS was_changed
FROM stg_subscription_events AS e
LEFT JOIN plan_spellings AS f ON f.spelled = e.plan_from
LEFT JOIN plan_spellings AS t ON t.spelled = e.plan_to
