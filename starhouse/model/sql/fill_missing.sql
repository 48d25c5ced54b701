-- Product costs before and after filling.
SELECT prd_id, v.prd_cost AS raw_prd_cost, ifnull(v.prd_cost, 0) AS prd_cost FROM crm_prd_info AS v
