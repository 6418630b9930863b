-- Each date text in the exports that can be read, with its date and the form it is written in.
SELECT
    spelling,
    CASE
        WHEN regexp_full_match(trim(spelling), '\d{4}-\d{1,2}-\d{1,2}') THEN 'iso'
        WHEN regexp_full_match(trim(spelling), '\d{1,2}/\d{1,2}/\d{4}') THEN 'slash'
        WHEN regexp_full_match(trim(spelling), '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN 'month_name'
    END AS form,
    CAST(try_strptime(trim(spelling), ['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y']) AS DATE) AS parsed
FROM (SELECT signup_date AS spelling FROM crm_customers UNION SELECT event_date FROM subscription_events)
WHERE form IS NOT NULL AND parsed IS NOT NULL
