-- A refreshed table holds exactly the cleansed order lines.
-- uses: silver_sales
FROM silver_sales
