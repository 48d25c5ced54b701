-- The objects of a warehouse that is built from the raw tables.
-- uses: load_silver, publish_gold, report_customers, report_products
WITH widths (table_name, raw_width, cleansed_width) AS (
    VALUES ('crm_cust_info', 7, 8), ('crm_prd_info', 7, 9), ('crm_sales_details', 9, 10),
        ('erp_cust_az12', 3, 4), ('erp_loc_a101', 2, 3), ('erp_px_cat_g1v2', 4, 5)
)
SELECT 'bronze' AS layer, table_name AS object_name, 'table' AS object_type,
    raw_width AS column_count, source_rows AS row_count
FROM load_silver JOIN widths USING (table_name)
UNION ALL
SELECT 'silver', table_name, 'table', cleansed_width, loaded_rows
FROM load_silver JOIN widths USING (table_name)
UNION ALL SELECT 'gold', object_name, 'table', column_count, row_count FROM publish_gold
UNION ALL SELECT 'gold', 'report_customers', 'table', 15, count(*) FROM report_customers
UNION ALL SELECT 'gold', 'report_products', 'table', 14, count(*) FROM report_products
