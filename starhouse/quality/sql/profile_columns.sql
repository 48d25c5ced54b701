-- Position, type and nulls of every column of the star schema.
-- uses: fact_sales
SELECT 'dim_customers' AS object_name, *
FROM (WITH subject AS (FROM dim_customers) FROM (${described_columns}))
UNION ALL
SELECT 'dim_products', * FROM (WITH subject AS (FROM dim_products) FROM (${described_columns}))
UNION ALL
SELECT 'fact_sales', * FROM (WITH subject AS (FROM fact_sales) FROM (${described_columns}))
