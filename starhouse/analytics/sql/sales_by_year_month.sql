-- The monthly measures under each of the month's names.
-- uses: sales_by_month_start
SELECT year(month_start)::INT AS order_year, month(month_start)::INT AS order_month, month_start,
    strftime(month_start, '%Y-%b') AS month_label, * EXCLUDE (month_start)
FROM sales_by_month_start
