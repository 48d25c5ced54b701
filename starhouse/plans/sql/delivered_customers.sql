-- The next delivery of customers, cleansed like the stored ones.
WITH crm_cust_info AS (FROM crm_cust_delta)
FROM (${silver_customers})
