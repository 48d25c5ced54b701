-- Distinct amounts, quantities and prices that do not agree, in both layers.
-- uses: silver_sales
FROM (
    SELECT 'bronze' AS layer, sls_sales, sls_quantity, sls_price FROM crm_sales_details
    UNION
    SELECT 'silver', sls_sales, sls_quantity, sls_price FROM silver_sales
)
WHERE least(ifnull(sls_sales, 0), ifnull(sls_quantity, 0), ifnull(sls_price, 0)) < 1
    OR sls_price::HUGEINT * sls_quantity <> sls_sales
