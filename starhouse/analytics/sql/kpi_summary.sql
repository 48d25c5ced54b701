-- The six headline measures.
-- uses: sales_measures
SELECT measure_name, measure_value
FROM sales_measures, LATERAL (
    VALUES
        ('Total Sales', total_sales_amount),
        ('Total Quantity', total_items_sold),
        ('Average Price', avg_selling_price),
        ('Total No. of Orders', total_orders),
        ('Total No. of Products', (SELECT count(product_name) FROM dim_products)),
        ('Total No. of Customers', (SELECT count(*) FROM dim_customers))
) AS measures (measure_name, measure_value)
