SELECT
    source_table,
    regexp_replace(regexp_replace(trim(spelling), '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
    count(*) AS n_rows,
    count(parsed) AS n_parsed,
    min(parsed) AS earliest,
    max(parsed) AS latest,
    min(spelling) FILTER (parsed IS NULL) AS unparsed_example
FROM (
    SELECT 'crm_customers' AS source_table, signup_date AS spelling FROM crm_customers
    UNION ALL SELECT 'subscription_events', event_date FROM subscription_events
)
LEFT JOIN date_spellings USING (spelling)
GROUP BY ALL
