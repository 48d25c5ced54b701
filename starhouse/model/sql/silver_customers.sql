-- The newest record of each customer id, cleansed.
-- uses: keep_latest
SELECT * REPLACE (
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    ifnull(MAP {'s': 'Single', 'm': 'Married'}[lower(trim(cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    ifnull(MAP {'f': 'Female', 'm': 'Male'}[lower(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr
)
FROM keep_latest
