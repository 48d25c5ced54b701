-- Each product name's yearly sales against its mean.
-- uses: dated_sales
SELECT
    *,
    current_sales - avg_sales AS diff_avg,
    CASE sign(diff_avg) WHEN 1 THEN 'Above Avg' WHEN -1 THEN 'Below Avg' ELSE 'Avg' END
        AS avg_change
FROM (
    SELECT *, (sum(current_sales) OVER own // nullif(count(current_sales) OVER own, 0))::BIGINT
        AS avg_sales
    FROM (
        SELECT order_year, product_name, sum(sales_amount)::BIGINT AS current_sales
        FROM dated_sales
        GROUP BY ALL
    )
    WINDOW own AS (PARTITION BY product_name)
)
