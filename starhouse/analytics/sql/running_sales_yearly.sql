-- Yearly sales, their running total and the moving average price.
-- uses: yearly_progress
SELECT year_start AS order_date, total_sales, running_total_sales, moving_average_price
FROM yearly_progress
