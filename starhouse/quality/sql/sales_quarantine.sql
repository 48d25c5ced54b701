-- The cleansed lines that break a rule, with all the rules that they break.
-- uses: silver_sales, silver_products, silver_customers
FROM (
    SELECT *, concat_ws(
        ',',
        if(sls_order_dt IS NULL, 'no_order_date', NULL),
        if(least(sls_ship_dt, sls_due_dt) < sls_order_dt, 'date_order', NULL),
        if(
            least(ifnull(sls_sales, 0), ifnull(sls_quantity, 0), ifnull(sls_price, 0)) < 1
                OR sls_price::HUGEINT * sls_quantity <> sls_sales,
            'amounts',
            NULL
        ),
        if(sls_prd_key IN (SELECT prd_key FROM silver_products), NULL, 'unknown_product'),
        if(sls_cust_id IN (SELECT cst_id FROM silver_customers), NULL, 'unknown_customer')
    ) AS reasons
    FROM silver_sales
)
WHERE reasons <> ''
