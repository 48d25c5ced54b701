-- Monthly sales and the total of the month, or of the year so far.
-- uses: sales_by_year_month
SELECT 'month' AS reset_period, month_start AS order_date, total_sales,
    total_sales AS running_total_sales
FROM sales_by_year_month
UNION ALL
SELECT 'year', month_start, total_sales,
    (sum(total_sales) OVER (PARTITION BY order_year ORDER BY order_month))::BIGINT
FROM sales_by_year_month
