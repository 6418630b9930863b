-- The reporting period a month later.
SELECT DATE '2025-07-31' AS as_of_date, DATE '2022-01-01' AS calendar_start, DATE '2025-07-01' AS calendar_end
