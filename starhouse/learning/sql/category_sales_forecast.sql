-- Twelve months per category from one slope and a level for each month of the year.
-- uses: dated_sales
WITH span AS (SELECT min(month_start) AS opens, max(month_start) AS closes FROM dated_sales),
history AS (
    SELECT category, month(month_start) AS season, date_diff('month', opens, month_start) AS t,
        ifnull((
            SELECT sum(sales_amount)
            FROM dated_sales AS s
            WHERE s.category IS NOT DISTINCT FROM c.category AND s.month_start = m.month_start
        ), 0)::DOUBLE AS y
    FROM (SELECT DISTINCT category FROM dated_sales) AS c,
        span,
        generate_series(opens, closes, INTERVAL 1 MONTH) AS m (month_start)
),
seasons AS (
    SELECT category, season, avg(t) AS mean_t, avg(y) AS mean_y,
        sum(regr_sxy(y, t)) OVER own / nullif(sum(regr_sxx(y, t)) OVER own, 0) AS slope
    FROM history
    GROUP BY category, season
    WINDOW own AS (PARTITION BY category)
)
SELECT category, ahead::DATE AS forecast_month,
    mean_y + slope * (date_diff('month', opens, ahead) - mean_t) AS forecast_sales
FROM seasons,
    span,
    generate_series(closes + INTERVAL 1 MONTH, closes + INTERVAL 1 YEAR, INTERVAL 1 MONTH)
        AS f (ahead)
WHERE month(ahead) = season AND date_diff('month', opens, closes) >= 23
