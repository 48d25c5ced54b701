-- The pairs of products that share at least three orders.
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders
    FROM (SELECT DISTINCT sls_ord_num AS basket, sls_prd_key AS product FROM crm_sales_details)
    WHERE basket IS NOT NULL AND product IS NOT NULL
)
SELECT
    *,
    pair_orders::DOUBLE * (SELECT count(DISTINCT basket) FROM contents) / (orders_a * orders_b)
        AS lift
FROM (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM contents AS a
    JOIN contents AS b ON a.basket = b.basket AND a.product < b.product
    GROUP BY ALL
)
WHERE pair_orders >= 3
