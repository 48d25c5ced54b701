-- Sales per order date.
-- uses: dated_sales
SELECT order_date, sum(sales_amount)::BIGINT AS total_sales FROM dated_sales GROUP BY ALL
