-- Spending, lifespan and segment of each customer id with a dated line.
-- uses: silver_sales
SELECT
    *,
    date_diff('month', first_order_date, last_order_date)::INT AS customer_lifespan,
    CASE
        WHEN customer_lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
        WHEN customer_lifespan >= 12 AND total_sales < 5000 THEN 'Regular'
        ELSE 'New'
    END AS customer_segment
FROM (
    SELECT sls_cust_id AS customer_id, sum(sls_sales)::BIGINT AS total_sales,
        min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY ALL
)
