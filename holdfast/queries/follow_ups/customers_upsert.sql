WITH winners AS (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (file_name, line_no)
    FROM (SELECT * FROM crm_customers UNION ALL BY NAME SELECT * FROM customer_records)
    ORDER BY exported_at DESC NULLS LAST, file_name DESC, line_no DESC
),
same AS (SELECT * EXCLUDE (exported_at) FROM winners INTERSECT SELECT * FROM crm_customers)
SELECT *, CASE
    WHEN customer_id IN (SELECT customer_id FROM same) THEN 'unchanged'
    WHEN customer_id IN (SELECT customer_id FROM crm_customers) THEN 'updated'
    ELSE 'inserted'
END AS change
FROM winners
