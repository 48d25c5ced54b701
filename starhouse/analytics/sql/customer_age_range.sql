-- The oldest and the youngest customer, with their ages in 2025.
-- uses: dim_customers
SELECT
    earliest AS oldest_customer_birthdate,
    (2025 - year(earliest))::INT AS oldest_customer_age,
    latest AS youngest_customer_birthdate,
    (2025 - year(latest))::INT AS youngest_customer_age
FROM (SELECT min(birthdate) AS earliest, max(birthdate) AS latest FROM dim_customers)
