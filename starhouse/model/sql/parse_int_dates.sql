-- Integer dates beside the days that they name.
SELECT
    sls_ord_num,
    COLUMNS('sls_.*_dt') AS 'raw_\0',
    if(COLUMNS('sls_.*_dt') BETWEEN 10000000 AND 99999999,
        try_strptime(COLUMNS('sls_.*_dt')::TEXT, '%Y%m%d')::DATE, NULL)
FROM crm_sales_details
