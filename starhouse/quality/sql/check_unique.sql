-- Repeated pairs of order number and product.
SELECT sls_ord_num, sls_prd_key, count(*) AS duplicate_count
FROM crm_sales_details
GROUP BY ALL
HAVING duplicate_count >= 2
