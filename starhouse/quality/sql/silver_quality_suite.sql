-- The number of findings of each check on the cleansed tables.
-- uses: silver_customers, check_primary_key, check_validity_range, check_int_dates
-- uses: check_date_order, check_sales_consistency, check_date_range
SELECT *, findings = 0 AS passed
FROM (
    VALUES
        ('customer_id', (
            SELECT count(*)
            FROM (SELECT cst_id FROM silver_customers GROUP BY ALL HAVING count(cst_id) <> 1)
        )),
        ('product_id', (SELECT count(*) FROM check_primary_key WHERE table_name = 'crm_prd_info')),
        ('customer_key_spaces', (SELECT count(*) FROM silver_customers WHERE cst_key LIKE ' %')),
        ('product_name_spaces', (SELECT count(*) FROM silver_products WHERE prd_nm LIKE ' %')),
        ('category_spaces', (
            SELECT count(*) FROM erp_px_cat_g1v2 WHERE ' ' IN (cat[1], subcat[1], maintenance[1])
        )),
        ('product_cost', (SELECT count(*) FROM silver_products WHERE (prd_cost >= 0) IS NOT TRUE)),
        ('product_dates', (SELECT count(*) FROM check_validity_range WHERE layer = 'silver')),
        ('due_dates', (SELECT count(*) FROM check_int_dates WHERE column_name = 'sls_due_dt')),
        ('sales_dates', (SELECT count(*) FROM check_date_order)),
        ('sales_amounts', (SELECT count(*) FROM check_sales_consistency WHERE layer = 'silver')),
        ('birthdates', (SELECT count(*) FROM check_date_range WHERE layer = 'silver'))
) AS checks (check_name, findings)
