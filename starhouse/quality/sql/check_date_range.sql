-- Distinct implausible birthdates, in both layers.
-- uses: silver_demographics
FROM (
    SELECT 'bronze' AS layer, bdate FROM erp_cust_az12
    UNION
    SELECT 'silver', bdate FROM silver_demographics
)
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2025-02-01'
