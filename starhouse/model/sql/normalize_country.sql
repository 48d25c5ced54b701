-- Countries as delivered beside their standard names.
SELECT
    cid,
    raw_cntry,
    ifnull(
        MAP {'de': 'Germany', 'us': 'United States', 'usa': 'United States', '': 'n/a'}
            [lower(bare)],
        bare
    ) AS cntry
FROM (SELECT cid, cntry AS raw_cntry, trim(ifnull(cntry, ''), ' ') AS bare FROM erp_loc_a101)
