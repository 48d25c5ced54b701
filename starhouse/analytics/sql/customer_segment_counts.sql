-- Customers per spending segment.
-- uses: fact_sales
SELECT
    CASE
        WHEN months >= 12 AND spent > 5000 THEN 'VIP'
        WHEN months >= 12 AND spent < 5000 THEN 'Regular'
        ELSE 'New'
    END AS customer_segment,
    count(customer_key) AS total_customers
FROM (
    SELECT customer_key, sum(sales_amount) AS spent,
        date_diff('month', min(order_date), max(order_date)) AS months
    FROM fact_sales
    GROUP BY ALL
)
GROUP BY ALL
