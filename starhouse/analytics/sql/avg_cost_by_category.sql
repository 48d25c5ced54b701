-- The whole-unit mean cost per category.
-- uses: dim_products
SELECT category, (sum(cost) // count(*))::BIGINT AS avg_cost FROM dim_products GROUP BY ALL
