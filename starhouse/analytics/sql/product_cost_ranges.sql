-- Each current product with its cost range.
-- uses: dim_products
SELECT
    product_key,
    product_name,
    cost,
    CASE
        WHEN cost < 100 THEN 'Below 100'
        WHEN cost <= 500 THEN '100-500'
        WHEN cost <= 1000 THEN '500-1000'
        ELSE 'Above 1000'
    END AS cost_range
FROM dim_products
