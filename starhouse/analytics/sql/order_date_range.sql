-- The first and last order date.
-- uses: silver_sales
SELECT *, (year(last_order_date) - year(first_order_date))::INT AS order_range_years
FROM (
    SELECT min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
    FROM silver_sales
)
