-- The raw customers with their creation date as a date.
SELECT * REPLACE (
    if(
        regexp_full_match(cst_create_date, ' *\d{4}-\d\d-\d\d *')
            AND cst_create_date NOT LIKE '%0000-%',
        try_strptime(trim(cst_create_date, ' '), '%Y-%m-%d')::DATE,
        NULL
    ) AS cst_create_date
)
FROM crm_cust_info
