-- Customers per resolved gender.
-- uses: dim_customers
SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY ALL
