-- The five product names with the highest revenue.
-- uses: ranked_products
SELECT product_name, total_revenue, r.rank_products::INT AS rank_products
FROM ranked_products AS r
WHERE r.rank_products <= 5
