-- The next delivery of order lines, cleansed like the stored ones.
WITH crm_sales_details AS (FROM crm_sales_delta)
FROM (${silver_sales})
