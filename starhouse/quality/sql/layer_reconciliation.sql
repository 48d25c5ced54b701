-- Monthly lines and revenue in each layer.
-- uses: fact_sales
SELECT source.order_month, source_lines, changed AS repaired_lines, fact_lines, orphan_lines,
    bronze_sales, repaired AS silver_sales, gold_sales
FROM (
    SELECT
        date_trunc('month', order_day)::DATE AS order_month,
        count(*) AS source_lines,
        count(*) FILTER (amount IS DISTINCT FROM sls_sales OR price IS DISTINCT FROM sls_price)
            AS changed,
        sum(sls_sales)::BIGINT AS bronze_sales,
        sum(amount)::BIGINT AS repaired
    FROM repaired_lines
    GROUP BY ALL
) AS source
JOIN (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        count(*) AS fact_lines,
        count(*) - count(customer_key + product_key) AS orphan_lines,
        sum(sales_amount)::BIGINT AS gold_sales
    FROM fact_sales
    GROUP BY ALL
) AS fact ON source.order_month IS NOT DISTINCT FROM fact.order_month
