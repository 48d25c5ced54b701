-- Raw text values that start or end with a space.
SELECT *, raw_value LIKE ' %' AS leading_space, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info' AS table_name, column_name, raw_value
    FROM crm_cust_info UNPIVOT (
        raw_value
        FOR column_name IN (cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr)
    )
    UNION ALL
    SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
    UNION ALL
    SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
    UNION ALL
    SELECT 'erp_px_cat_g1v2', column_name, raw_value
    FROM erp_px_cat_g1v2 UNPIVOT (raw_value FOR column_name IN (cat, subcat, maintenance))
)
WHERE raw_value LIKE ' %' OR raw_value LIKE '% '
GROUP BY ALL
