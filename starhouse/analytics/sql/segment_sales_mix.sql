-- Sales by the labels of both reports.
-- uses: report_customers, report_products
SELECT
    customer_segment,
    age_group,
    product_segments,
    sum(sales_amount)::BIGINT AS total_sales,
    count(DISTINCT customer_key) AS total_customers,
    sum(quantity)::BIGINT AS total_quantity
FROM dated_sales
JOIN report_customers USING (customer_key)
JOIN report_products USING (product_key)
GROUP BY ALL
