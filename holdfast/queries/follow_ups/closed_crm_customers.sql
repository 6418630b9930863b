SELECT * FROM merged_crm_customers
