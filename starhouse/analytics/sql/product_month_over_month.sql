-- Each product name's monthly sales against its mean and its nearest earlier month.
-- uses: dated_sales
SELECT
    * EXCLUDE (pm_sales),
    current_sales - avg_sales AS diff_avg,
    CASE sign(diff_avg) WHEN 1 THEN 'Above Avg' WHEN -1 THEN 'Below Avg' ELSE 'Avg' END
        AS avg_change,
    pm_sales,
    current_sales - pm_sales AS diff_pm,
    CASE sign(diff_pm) WHEN 1 THEN 'Increase' WHEN -1 THEN 'Decrease' ELSE 'No Change' END
        AS pm_change
FROM (
    SELECT
        *,
        (sum(current_sales) OVER own // nullif(count(current_sales) OVER own, 0))::BIGINT
            AS avg_sales,
        lag(current_sales) OVER (own ORDER BY order_month) AS pm_sales
    FROM (
        SELECT month_start AS order_month, product_name, sum(sales_amount)::BIGINT AS current_sales
        FROM dated_sales
        GROUP BY ALL
    )
    WINDOW own AS (PARTITION BY product_name)
)
