-- Lines, sales and units per order date.
-- uses: silver_sales
SELECT sls_order_dt AS order_date, count(*) AS line_count, sum(sls_sales)::BIGINT AS total_sales,
    sum(sls_quantity)::BIGINT AS total_quantity
FROM silver_sales
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
