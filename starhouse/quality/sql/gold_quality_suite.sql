-- The number of findings of each check on the star schema.
-- uses: check_join_fanout, check_orphan_facts
SELECT *, findings = 0 AS passed
FROM (
    VALUES
        ('customer_key_unique', (
            SELECT count(*)
            FROM (SELECT customer_key FROM dim_customers GROUP BY ALL HAVING count(*) >= 2)
        )),
        ('product_key_unique', (
            SELECT count(*)
            FROM (SELECT product_key FROM dim_products GROUP BY ALL HAVING count(*) >= 2)
        )),
        ('customer_fanout', (
            SELECT count(*) FROM check_join_fanout WHERE dimension_name = 'customers'
        )),
        ('product_fanout', (
            SELECT count(*) FROM check_join_fanout WHERE dimension_name = 'products'
        )),
        ('orphan_facts', (SELECT count(*) FROM check_orphan_facts))
) AS checks (check_name, findings)
