-- Products, customers and customers with an order.
-- uses: fact_sales
SELECT
    (SELECT count(*) FROM dim_products) AS total_products,
    (SELECT count(*) FROM dim_customers) AS total_customers,
    (SELECT count(*) FROM dim_customers SEMI JOIN fact_sales USING (customer_key))
        AS ordering_customers
