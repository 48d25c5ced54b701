-- Yearly margin per product, with each line costed at the version valid on its order date.
-- uses: silver_sales, silver_products
SELECT
    year(sls_order_dt)::INT AS order_year,
    sls_prd_key AS product_number,
    count(*) AS line_count,
    count(line_margin) AS costed_lines,
    (sum(sls_sales) FILTER (line_margin IS NOT NULL))::BIGINT AS total_sales,
    sum(sls_sales - line_margin)::BIGINT AS total_cost,
    sum(line_margin)::BIGINT AS margin
FROM (
    SELECT *, sls_sales - sls_quantity::BIGINT * (
        SELECT prd_cost
        FROM silver_products
        WHERE prd_key = sls_prd_key
            AND sls_order_dt BETWEEN prd_start_dt AND ifnull(prd_end_dt, sls_order_dt)
        ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC
        LIMIT 1
    ) AS line_margin
    FROM silver_sales
    WHERE sls_order_dt IS NOT NULL
)
GROUP BY ALL
