-- The raw customers that have an id.
FROM crm_cust_info WHERE cst_id IS NOT NULL
