-- The five sold product names with the lowest revenue.
-- uses: ranked_products
SELECT product_name, total_revenue
FROM ranked_products
ORDER BY total_revenue NULLS FIRST, product_name NULLS FIRST
LIMIT 5
