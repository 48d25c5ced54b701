-- Amounts and prices before and after repair.
-- uses: repaired_lines
SELECT sls_ord_num, sls_quantity, sls_sales AS raw_sls_sales, sls_price AS raw_sls_price,
    amount AS sls_sales, price AS sls_price
FROM repaired_lines
