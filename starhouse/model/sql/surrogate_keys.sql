-- Dense keys for the cleansed customer ids.
-- uses: silver_customers
SELECT rank() OVER (ORDER BY cst_id) AS customer_key, cst_id, cst_key FROM silver_customers
