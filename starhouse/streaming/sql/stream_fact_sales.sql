-- The streamed fact ends up as the batch one.
-- uses: fact_sales
FROM fact_sales
