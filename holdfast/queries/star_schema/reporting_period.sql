-- The default as-of date and calendar bounds.
SELECT DATE '2025-06-30' AS as_of_date, DATE '2022-01-01' AS calendar_start, DATE '2025-06-01' AS calendar_end
