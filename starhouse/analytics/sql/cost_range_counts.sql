-- Current products per cost range.
-- uses: product_cost_ranges
SELECT cost_range, count(*) AS total_product_count FROM product_cost_ranges GROUP BY ALL
