-- Customers per year of creation.
-- uses: dim_customers
SELECT make_date(year(create_date), 1, 1) AS create_year, count(*) AS total_customer
FROM dim_customers
GROUP BY ALL
