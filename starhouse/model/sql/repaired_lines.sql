-- Raw order lines with their parsed days, repaired amount and repaired price.
SELECT
    *,
    if(COLUMNS('sls_(.*)_dt') BETWEEN 10000000 AND 99999999,
        try_strptime(COLUMNS('sls_(.*)_dt')::TEXT, '%Y%m%d')::DATE, NULL) AS '\1_day',
    if(ifnull(sls_sales, 0) < 1 OR sls_sales <> expected, expected, sls_sales) AS amount,
    if(ifnull(sls_price, 0) < 1, implied, sls_price) AS price
FROM (
    SELECT
        *,
        abs(sls_price::BIGINT) * sls_quantity AS expected,
        sls_sales::BIGINT // nullif(sls_quantity, 0) AS implied
    FROM crm_sales_details
)
