-- Versions that end before they start, in both layers.
-- uses: silver_products
SELECT layer, prd_id, prd_key, prd_start_dt::DATE AS start_date, prd_end_dt::DATE AS end_date
FROM (
    SELECT 'bronze' AS layer, * FROM crm_prd_info
    UNION ALL BY NAME
    SELECT 'silver' AS layer, * FROM silver_products
)
WHERE prd_start_dt > prd_end_dt
