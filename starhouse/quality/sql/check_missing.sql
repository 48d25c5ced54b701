-- Raw customer records without an id or a creation date.
SELECT 'cst_id' AS column_name, cst_id, cst_key, cst_create_date
FROM crm_cust_info
WHERE cst_id IS NULL
UNION ALL
SELECT 'cst_create_date', cst_id, cst_key, cst_create_date
FROM crm_cust_info
WHERE regexp_full_match(ifnull(cst_create_date, 'n/a'), '[Nn]/[Aa] *')
