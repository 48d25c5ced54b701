-- Cleansed keys without a parent record.
-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations
SELECT *, count(*) AS row_count
FROM (
    SELECT 'product_category' AS link_name, cat_id AS missing_key
    FROM silver_products ANTI JOIN erp_px_cat_g1v2 ON id = cat_id
    UNION ALL
    SELECT 'sales_product', sls_prd_key
    FROM silver_sales ANTI JOIN silver_products ON prd_key = sls_prd_key
    UNION ALL
    SELECT 'sales_customer', sls_cust_id::TEXT
    FROM silver_sales ANTI JOIN silver_customers ON cst_id = sls_cust_id
    UNION ALL
    SELECT 'demographics_customer', cid
    FROM silver_demographics ANTI JOIN silver_customers ON cst_key = cid
    UNION ALL
    SELECT 'location_customer', cid
    FROM silver_locations ANTI JOIN silver_customers ON cst_key = cid
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
