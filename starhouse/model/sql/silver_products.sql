-- Every product version, cleansed, with its end taken from the next version.
SELECT
    v.prd_id,
    replace(v.prd_key[1:5], '-', '_') AS cat_id,
    v.prd_key[7:] AS prd_key,
    v.prd_nm,
    ifnull(v.prd_cost, 0) AS prd_cost,
    ifnull(
        MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'}
            [lower(trim(v.prd_line, ' '))],
        'n/a'
    ) AS prd_line,
    v.prd_start_dt::DATE AS prd_start_dt,
    lead(v.prd_start_dt::DATE) OVER history - 1 AS prd_end_dt
FROM crm_prd_info AS v
WINDOW history AS (
    PARTITION BY v.prd_key
    ORDER BY v.prd_start_dt NULLS FIRST, v.prd_id NULLS FIRST, v.prd_nm NULLS FIRST,
        v.prd_cost NULLS FIRST, v.prd_line NULLS FIRST
)
