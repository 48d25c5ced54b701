-- Every raw spelling of the coded columns beside its cleansed value.
-- uses: decode_values, normalize_country
SELECT *, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name,
        raw_cst_marital_status AS raw_value, cst_marital_status AS clean_value
    FROM decode_values
    UNION ALL
    SELECT 'crm_cust_info', 'cst_gndr', raw_cst_gndr, cst_gndr FROM decode_values
    UNION ALL
    SELECT 'crm_prd_info', 'prd_line', prd_line, ifnull(
        MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'}
            [lower(trim(prd_line, ' '))],
        'n/a'
    )
    FROM crm_prd_info
    UNION ALL
    SELECT 'erp_cust_az12', 'gen', gen, ifnull(
        MAP {'f': 'Female', 'female': 'Female', 'm': 'Male', 'male': 'Male'}[lower(trim(gen, ' '))],
        'n/a'
    )
    FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_loc_a101', 'cntry', raw_cntry, cntry FROM normalize_country
    UNION ALL
    SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, maintenance FROM erp_px_cat_g1v2
)
GROUP BY ALL
