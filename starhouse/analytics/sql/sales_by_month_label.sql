-- The monthly measures by label.
-- uses: sales_by_month_start
SELECT strftime(month_start, '%Y-%b') AS month_label, * EXCLUDE (month_start)
FROM sales_by_month_start
