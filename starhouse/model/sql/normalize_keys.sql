-- The ERP's customer numbers beside their plain form.
SELECT 'erp_cust_az12' AS table_name, d.cid AS raw_cid,
    regexp_replace(d.cid, '^[Nn][Aa][Ss]', '') AS cid
FROM erp_cust_az12 AS d
UNION ALL
SELECT 'erp_loc_a101', cid, translate(cid, '-', '') FROM erp_loc_a101
