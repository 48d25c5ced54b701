-- Distinct product names per category.
-- uses: dim_products
SELECT category, count(product_name) AS total_products
FROM (SELECT DISTINCT category, product_name FROM dim_products)
GROUP BY ALL
