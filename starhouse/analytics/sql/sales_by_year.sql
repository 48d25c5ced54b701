-- Sales, customers and units per year.
-- uses: dated_sales
SELECT
    order_year,
    sum(sales_amount)::BIGINT AS total_sales,
    count(DISTINCT customer_key) AS total_customers,
    sum(quantity)::BIGINT AS total_quantity
FROM dated_sales
GROUP BY ALL
