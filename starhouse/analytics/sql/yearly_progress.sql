-- Yearly sales and prices with their running total and running mean.
-- uses: dated_sales
SELECT
    *,
    (sum(total_sales) OVER so_far)::BIGINT AS running_total_sales,
    (sum(avg_price) OVER so_far // nullif(count(avg_price) OVER so_far, 0))::BIGINT
        AS moving_average_price
FROM (
    SELECT
        make_date(order_year, 1, 1) AS year_start,
        sum(sales_amount)::BIGINT AS total_sales,
        (sum(price) // nullif(count(price), 0))::BIGINT AS avg_price
    FROM dated_sales
    GROUP BY ALL
)
WINDOW so_far AS (ORDER BY year_start)
