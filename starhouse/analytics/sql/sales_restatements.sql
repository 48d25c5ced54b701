-- Monthly lines and sales just before and after each of three deliveries.
-- uses: silver_sales
WITH RECURSIVE
incoming AS (
    FROM (
        SELECT 1 AS delivery_no, *
        FROM (WITH crm_sales_details AS (FROM crm_sales_delta) FROM (${silver_sales}))
        UNION ALL
        SELECT 2, * FROM (WITH crm_sales_details AS (FROM crm_sales_delta_2) FROM (${silver_sales}))
        UNION ALL
        SELECT 3, * FROM (WITH crm_sales_details AS (FROM crm_sales_delta_3) FROM (${silver_sales}))
    )
    WHERE sls_ord_num IS NOT NULL
),
states (applied, sls_ord_num, sls_order_dt, sls_sales) AS (
    (
        SELECT 0, sls_ord_num, sls_order_dt, sls_sales FROM silver_sales
        UNION ALL
        SELECT delivery_no, sls_ord_num, sls_order_dt, sls_sales FROM incoming
    )
    UNION ALL
    SELECT applied + 1, sls_ord_num, sls_order_dt, sls_sales
    FROM states ANTI JOIN incoming
        ON incoming.sls_ord_num = states.sls_ord_num AND delivery_no = applied + 1
    WHERE applied < 3
),
earlier AS (SELECT applied + 1 AS delivery_no, * FROM states WHERE applied < 3),
roles AS (
    SELECT 'before' AS role, * FROM earlier
    UNION ALL BY NAME
    SELECT 'after' AS role, applied AS delivery_no, * FROM states WHERE applied > 0
    UNION ALL BY NAME
    SELECT 'new' AS role, * FROM incoming ANTI JOIN earlier USING (delivery_no, sls_ord_num)
    UNION ALL BY NAME
    SELECT 'resent' AS role, * FROM incoming SEMI JOIN earlier USING (delivery_no, sls_ord_num)
    UNION ALL BY NAME
    SELECT 'replaced' AS role, * FROM earlier SEMI JOIN incoming USING (delivery_no, sls_ord_num)
)
SELECT
    delivery_no,
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    count(*) FILTER (role = 'before') AS lines_before,
    count(*) FILTER (role = 'after') AS lines_after,
    ifnull(sum(sls_sales) FILTER (role = 'before'), 0)::BIGINT AS sales_before,
    ifnull(sum(sls_sales) FILTER (role = 'new'), 0)::BIGINT AS new_sales,
    ifnull(sum(sls_sales) FILTER (role = 'resent'), 0)::BIGINT AS resent_sales,
    ifnull(sum(sls_sales) FILTER (role = 'replaced'), 0)::BIGINT AS replaced_sales,
    ifnull(sum(sls_sales) FILTER (role = 'after'), 0)::BIGINT AS sales_after
FROM roles
GROUP BY ALL
