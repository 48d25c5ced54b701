-- The five best-selling product names per year and country.
-- uses: dated_sales
SELECT
    order_year,
    country,
    (row_number() OVER (PARTITION BY order_year, country ORDER BY total_revenue DESC, product_name))
        ::INT AS rank_products,
    product_name,
    total_revenue
FROM (
    SELECT order_year, country, product_name, sum(sales_amount)::BIGINT AS total_revenue
    FROM dated_sales
    WHERE product_name IS NOT NULL AND sales_amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank_products <= 5
