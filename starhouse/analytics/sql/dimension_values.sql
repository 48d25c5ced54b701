-- The distinct countries and categories.
-- uses: dim_customers, dim_products
SELECT 'country' AS dimension_name, country AS dimension_value FROM dim_customers
UNION
SELECT 'category', category FROM dim_products
