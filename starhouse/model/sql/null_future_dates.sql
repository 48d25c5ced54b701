-- Birthdates before and after blanking those later than 2025-02-01.
SELECT cid, d.bdate AS raw_bdate, if(d.bdate > DATE '2025-02-01', NULL, d.bdate) AS bdate
FROM erp_cust_az12 AS d
