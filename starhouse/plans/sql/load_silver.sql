-- Source rows, rows, nulls and n/a values of each cleansed table.
-- uses: scan_table, silver_customers, silver_products, silver_sales, silver_demographics
-- uses: silver_locations, silver_categories
SELECT
    table_name,
    row_count AS source_rows,
    count(cells) AS loaded_rows,
    ifnull(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values,
    ifnull(sum(len([cell FOR cell IN cells IF cell = 'n/a'])), 0)::BIGINT AS na_values
FROM scan_table
LEFT JOIN (
    SELECT 'crm_cust_info' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', [UNPACK(COLUMNS(*)::TEXT)] FROM silver_products
    UNION ALL SELECT 'crm_sales_details', [UNPACK(COLUMNS(*)::TEXT)] FROM silver_sales
    UNION ALL SELECT 'erp_cust_az12', [UNPACK(COLUMNS(*)::TEXT)] FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', [UNPACK(COLUMNS(*)::TEXT)] FROM silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', [UNPACK(COLUMNS(*)::TEXT)] FROM silver_categories
) USING (table_name)
GROUP BY ALL
