-- What was ordered but not yet shipped, per category and day.
-- uses: dated_sales
WITH waits AS (
    SELECT category, order_number, order_date, sales_amount,
        unnest(range(least(shipping_date, DATE '2025-02-02') - order_date))::INTEGER AS waited
    FROM dated_sales
)
SELECT
    category,
    order_date + waited AS snapshot_date,
    count(DISTINCT order_number) AS open_orders,
    count(*) AS open_lines,
    sum(sales_amount)::BIGINT AS open_sales,
    max(waited) AS longest_wait
FROM waits
GROUP BY ALL
