-- The plans at the prices of the July close.
SELECT * FROM (VALUES ('Starter', 1, 35), ('Growth', 2, 120), ('Pro', 3, 300), ('Enterprise', 4, 1100))
    AS plans(plan_name, place, price)
