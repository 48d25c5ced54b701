-- Sales, customers and units per calendar month.
-- uses: dated_sales
SELECT
    month_start,
    sum(sales_amount)::BIGINT AS total_sales,
    count(DISTINCT customer_key) AS total_customers,
    sum(quantity)::BIGINT AS total_quantity
FROM dated_sales
GROUP BY ALL
