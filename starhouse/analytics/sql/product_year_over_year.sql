-- Each product name's yearly sales against its mean and its nearest earlier year.
-- uses: product_vs_average
SELECT
    *,
    current_sales - py_sales AS diff_py,
    CASE sign(diff_py) WHEN 1 THEN 'Increase' WHEN -1 THEN 'Decrease' ELSE 'No Change' END
        AS py_change
FROM (
    SELECT this.*, earlier.current_sales AS py_sales
    FROM product_vs_average AS this
    ASOF LEFT JOIN product_vs_average AS earlier
        ON this.product_name IS NOT DISTINCT FROM earlier.product_name
        AND this.order_year > earlier.order_year
)
