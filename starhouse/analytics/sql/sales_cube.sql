-- Sales, customers and units by year, country and category, with every subtotal.
-- uses: dated_sales
SELECT
    grouping(order_year, country, category)::INT AS total_level,
    order_year,
    country,
    category,
    sum(sales_amount)::BIGINT AS total_sales,
    count(DISTINCT customer_key) AS total_customers,
    sum(quantity)::BIGINT AS total_quantity
FROM dated_sales
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
