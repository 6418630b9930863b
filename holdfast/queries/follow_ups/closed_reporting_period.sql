-- The reporting period of the July close.
SELECT DATE '2025-08-15' AS as_of_date, DATE '2021-10-01' AS calendar_start, DATE '2025-07-01' AS calendar_end
