-- Product keys beside their two parts.
SELECT prd_id, v.prd_key AS raw_prd_key, v.prd_key[7:] AS prd_key,
    replace(v.prd_key[1:5], '-', '_') AS cat_id
FROM crm_prd_info AS v
