-- Every order line with real dates and repaired amounts.
-- uses: repaired_lines
SELECT sls_ord_num, sls_prd_key, sls_cust_id, order_day AS sls_order_dt, ship_day AS sls_ship_dt,
    due_day AS sls_due_dt, amount AS sls_sales, sls_quantity, price AS sls_price
FROM repaired_lines
