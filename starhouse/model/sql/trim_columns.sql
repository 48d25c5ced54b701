-- Customer names before and after trimming.
SELECT cst_id, cst_firstname AS raw_cst_firstname, cst_lastname AS raw_cst_lastname,
    trim(COLUMNS(['cst_firstname', 'cst_lastname']), ' ')
FROM crm_cust_info
