-- Revenue per category.
-- uses: wide_sales
SELECT category, sum(sales_amount)::BIGINT AS total_revenue FROM wide_sales GROUP BY ALL
