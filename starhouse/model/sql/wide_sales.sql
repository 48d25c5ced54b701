-- The rows of the fact with every column of both dimensions.
-- uses: silver_sales, dim_products, dim_customers
FROM silver_sales AS line (
    order_number, product, customer, order_date, shipping_date, due_date, sales_amount, quantity,
    price
)
LEFT JOIN dim_products ON product_number = product
LEFT JOIN dim_customers ON customer_id = customer
