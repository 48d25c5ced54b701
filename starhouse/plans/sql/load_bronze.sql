-- Rows, rejects and nulls of each feed.
-- uses: judged_lines
SELECT
    table_name,
    count(feed) - count(reason) AS loaded_rows,
    count(reason) AS rejected_rows,
    ifnull(sum(len(f) - list_count(f)) FILTER (reason IS NULL), 0)::BIGINT AS null_values
FROM unnest([
    'crm_cust_info', 'crm_prd_info', 'crm_sales_details',
    'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'
]) AS tables (table_name)
LEFT JOIN judged_lines ON feed = table_name
GROUP BY ALL
