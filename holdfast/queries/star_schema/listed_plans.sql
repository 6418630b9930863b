-- The default plans, their ranks and their assumed monthly prices.
SELECT * FROM (VALUES ('Starter', 1, 29), ('Growth', 2, 99), ('Pro', 3, 249), ('Enterprise', 4, 999))
    AS plans(plan_name, place, price)
