-- Every sold product name with its revenue rank.
-- uses: wide_sales
SELECT
    row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST)
        AS rank_products,
    *
FROM (SELECT product_name, sum(sales_amount)::BIGINT AS total_revenue FROM wide_sales GROUP BY ALL)
