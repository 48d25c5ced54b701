-- Each cleansed customer beside every demographic and location row with their number.
-- uses: silver_customers, silver_demographics, silver_locations
SELECT c.*, d.bdate, d.gen, l.cntry, coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS new_gen
FROM silver_customers AS c
LEFT JOIN silver_demographics AS d ON d.cid = c.cst_key
LEFT JOIN silver_locations AS l ON l.cid = c.cst_key
