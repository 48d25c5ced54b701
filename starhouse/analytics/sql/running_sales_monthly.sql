-- Monthly sales and the total of all months so far.
-- uses: sales_by_month_start
SELECT
    month_start AS order_date,
    total_sales,
    (SELECT sum(total_sales) FROM sales_by_month_start WHERE month_start <= m.month_start)::BIGINT
        AS running_total_sales
FROM sales_by_month_start AS m
