-- The customer report, with the accepted feed lines in place of the six raw tables.
-- uses: judged_lines, read_feed
WITH accepted AS MATERIALIZED (FROM judged_lines WHERE reason IS NULL),
crm_cust_info (
    cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
) AS MATERIALIZED (
    SELECT f[1]::BIGINT, f[2], f[3], f[4], f[5], f[6], f[7]
    FROM accepted
    WHERE feed = 'crm_cust_info'
),
crm_prd_info AS MATERIALIZED (FROM read_feed),
crm_sales_details (
    sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
    sls_quantity, sls_price
) AS MATERIALIZED (
    SELECT f[1], f[2], f[3]::BIGINT, f[4]::INT, f[5]::INT, f[6]::INT,
        f[7]::INT, f[8]::INT, f[9]::INT
    FROM accepted
    WHERE feed = 'crm_sales_details'
),
erp_cust_az12 (cid, bdate, gen) AS MATERIALIZED (
    SELECT f[1], f[2]::DATE, f[3] FROM accepted WHERE feed = 'erp_cust_az12'
),
erp_loc_a101 (cid, cntry) AS (SELECT f[1], f[2] FROM accepted WHERE feed = 'erp_loc_a101'),
erp_px_cat_g1v2 (id, cat, subcat, maintenance) AS (
    SELECT f[1], f[2], f[3], f[4] FROM accepted WHERE feed = 'erp_px_cat_g1v2'
)
FROM (${report_customers})
