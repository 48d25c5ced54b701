-- Delivered ends of product versions beside the rebuilt ones.
SELECT prd_id, prd_key, prd_start_dt, v.prd_end_dt AS raw_prd_end_dt,
    lead(prd_start_dt::DATE) OVER history - 1 AS prd_end_dt
FROM crm_prd_info AS v
WINDOW history AS (
    PARTITION BY prd_key
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
        prd_line NULLS FIRST
)
