-- Business keys that a dimension holds more than once.
-- uses: dim_customers, dim_products
SELECT *, count(*) AS row_count
FROM (
    SELECT 'customers' AS dimension_name, customer_id::TEXT AS business_key FROM dim_customers
    UNION ALL
    SELECT 'products', product_number FROM dim_products
)
GROUP BY ALL
HAVING row_count >= 2
