-- The product versions that have not ended.
-- uses: silver_products
FROM silver_products WHERE prd_end_dt IS NULL
