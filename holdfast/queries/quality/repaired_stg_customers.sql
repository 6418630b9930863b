-- Staged customers with plans in title case.
SELECT c.* REPLACE (titled AS initial_plan) FROM stg_customers AS c LEFT JOIN plan_spellings ON spelled = c.initial_plan
