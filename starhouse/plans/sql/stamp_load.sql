-- The cleansed customers, stamped with the start of 2025-02-01.
-- uses: silver_customers
SELECT *, TIMESTAMP '2025-02-01' AS dwh_create_date FROM silver_customers
