-- Yearly prices and their moving average.
-- uses: yearly_progress
SELECT year_start AS order_date, avg_price, moving_average_price FROM yearly_progress
