-- The keyed customers after the next delivery, with what happened to each.
-- uses: delivered_customers, silver_customers
WITH winners AS (
    SELECT DISTINCT ON (cst_id) * EXCLUDE (incoming)
    FROM (
        SELECT *, false AS incoming FROM silver_customers
        UNION ALL
        SELECT *, true FROM delivered_customers
    )
    ORDER BY cst_create_date DESC NULLS LAST, incoming DESC
)
SELECT
    row_number() OVER (ORDER BY stored.cst_id IS NULL, winner.cst_id) AS customer_key,
    winner.*,
    CASE
        WHEN stored.cst_id IS NULL THEN 'inserted'
        WHEN winner IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM winners AS winner
LEFT JOIN silver_customers AS stored ON stored.cst_id = winner.cst_id
