-- The distinct paths from category to product name.
-- uses: dim_products
FROM dim_products SELECT category, subcategory, product_name GROUP BY ALL
