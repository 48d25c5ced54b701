-- The totals of the fact.
-- uses: fact_sales
SELECT
    sum(sales_amount)::BIGINT AS total_sales_amount,
    sum(quantity)::BIGINT AS total_items_sold,
    (sum(price) // nullif(count(price), 0))::BIGINT AS avg_selling_price,
    count(DISTINCT order_number) AS total_orders
FROM fact_sales
