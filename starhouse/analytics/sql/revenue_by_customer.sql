-- Revenue per customer.
-- uses: wide_sales
SELECT customer_key, first_name, last_name, sum(sales_amount)::BIGINT AS total_revenue
FROM wide_sales
GROUP BY ALL
