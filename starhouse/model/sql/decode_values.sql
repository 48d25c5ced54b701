-- Customers' codes beside their labels.
SELECT
    cst_id,
    c.cst_marital_status AS raw_cst_marital_status,
    c.cst_gndr AS raw_cst_gndr,
    ifnull(MAP {'s': 'Single', 'm': 'Married'}[lower(trim(c.cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    ifnull(MAP {'f': 'Female', 'm': 'Male'}[lower(trim(c.cst_gndr, ' '))], 'n/a') AS cst_gndr
FROM crm_cust_info AS c
