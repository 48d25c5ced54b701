-- ERP locations, cleansed.
-- uses: normalize_country
SELECT translate(cid, '-', '') AS cid, cntry FROM normalize_country
