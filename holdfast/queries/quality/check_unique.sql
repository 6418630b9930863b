SELECT model, column_name, value, count(*) AS n_rows
FROM checked_values
WHERE model <> 'stg_usage_events' AND column_name NOT LIKE '%date' AND value IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
