-- The stored and the delivered order lines together.
-- uses: delivered_sales, silver_sales
FROM silver_sales UNION ALL FROM delivered_sales
