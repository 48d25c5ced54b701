-- The products on at least one percent of a year's lines.
-- uses: silver_sales
SELECT *, (sum(approx_lines) OVER (PARTITION BY order_year))::BIGINT AS year_lines
FROM (
    SELECT year(sls_order_dt)::INT AS order_year, sls_prd_key AS product_number,
        count(*) AS approx_lines
    FROM silver_sales
    WHERE sls_order_dt IS NOT NULL AND sls_prd_key IS NOT NULL
    GROUP BY ALL
)
QUALIFY approx_lines * 100 >= year_lines
