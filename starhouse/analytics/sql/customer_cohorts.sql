-- Activity of customers by the month of their first order.
-- uses: dated_sales
WITH cells AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, month_start)::INT AS months_since,
        count(DISTINCT customer_key) AS active_customers,
        sum(sales_amount)::BIGINT AS total_sales
    FROM (
        SELECT *, min(month_start) OVER (PARTITION BY customer_key) AS cohort_month
        FROM dated_sales
    )
    WHERE customer_key IS NOT NULL
    GROUP BY ALL
)
SELECT cohort_month, cell.months_since, opening.active_customers AS cohort_size,
    cell.active_customers, cell.active_customers / opening.active_customers AS retention,
    cell.total_sales
FROM cells AS cell
JOIN (FROM cells WHERE months_since = 0) AS opening USING (cohort_month)
