-- The streamed customers end up as the batch ones.
-- uses: silver_customers
FROM silver_customers
