-- The first day of each month of the reporting period.
SELECT CAST(m AS DATE) AS calendar_month
FROM reporting_period, range(calendar_start, calendar_end + 1, INTERVAL 1 MONTH) AS months(m)
