-- The accepted lines of the order feed, cleansed.
-- uses: judged_lines
WITH crm_sales_details (
    sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
    sls_quantity, sls_price
) AS MATERIALIZED (
    SELECT f[1], f[2], f[3]::BIGINT, f[4]::INT, f[5]::INT, f[6]::INT,
        f[7]::INT, f[8]::INT, f[9]::INT
    FROM judged_lines
    WHERE feed = 'crm_sales_details' AND reason IS NULL
)
FROM (${silver_sales})
