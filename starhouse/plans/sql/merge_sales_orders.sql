-- The order lines after delivered orders have replaced stored ones.
-- uses: delivered_sales, silver_sales
FROM silver_sales ANTI JOIN delivered_sales USING (sls_ord_num)
UNION ALL
FROM delivered_sales WHERE sls_ord_num IS NOT NULL
