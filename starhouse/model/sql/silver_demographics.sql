-- ERP demographics, cleansed as of 2025-02-01.
SELECT
    regexp_replace(d.cid, '^[Nn][Aa][Ss]', '') AS cid,
    if(d.bdate > DATE '2025-02-01', NULL, d.bdate) AS bdate,
    ifnull(
        MAP {'f': 'Female', 'female': 'Female', 'm': 'Male', 'male': 'Male'}
            [lower(trim(d.gen, ' '))],
        'n/a'
    ) AS gen
FROM erp_cust_az12 AS d
