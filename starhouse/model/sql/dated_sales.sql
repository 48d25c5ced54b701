-- The wide fact rows that have an order date, with their month and year.
-- uses: wide_sales
SELECT *, date_trunc('month', order_date)::DATE AS month_start, year(order_date)::INT AS order_year
FROM wide_sales
WHERE order_date IS NOT NULL
