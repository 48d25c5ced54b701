-- Each customer id with all the ids that it reaches through shared customer numbers.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.cst_id AS one, b.cst_id AS other
    FROM crm_cust_info AS a
    JOIN crm_cust_info AS b USING (cst_key)
    WHERE trim(cst_key, ' ') <> '' AND a.cst_id <> b.cst_id
),
reach (cst_id, reached) AS (
    SELECT DISTINCT cst_id, cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
    UNION
    SELECT cst_id, other FROM reach JOIN links ON one = reached
)
SELECT cst_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
